"""Compare a Spark result with an independent DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "profiles", "accounts", "mt5_accounts", "mt5_deals", "fx_rates", "bo_pnl", "trades",
    "payments", "cashier", "transfers", "watchlists", "processor_risk",
]


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.8g}") + 0.0
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.000000001"))
    if isinstance(v, int):
        return Decimal(v).quantize(Decimal("0.000000001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered_by: list[str] | None = None):
    """Same column names and the same multiset of rows (and order, when ``ordered_by``)."""
    names, expected = duckdb_rows(sql, data_dir)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = spark_df.collect()
    got_rows = [tuple(canon(x) for x in r) for r in got]
    exp_rows = [tuple(canon(x) for x in r) for r in expected]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    diff_a = Counter(got_rows) - Counter(exp_rows)
    diff_b = Counter(exp_rows) - Counter(got_rows)
    assert not diff_a and not diff_b, {
        "only_spark": list(diff_a.items())[:5],
        "only_duckdb": list(diff_b.items())[:5],
    }
    if ordered_by:
        idx = [names.index(c) for c in ordered_by]
        assert [tuple(r[i] for i in idx) for r in got_rows] == [tuple(r[i] for i in idx) for r in exp_rows]
