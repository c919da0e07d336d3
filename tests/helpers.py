"""Small-table builders for hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from riskfeatures.sources.tables import SCHEMAS


def table(spark, name, rows):
    """A DataFrame of ``name``'s declared schema from dicts (missing columns NULL)."""
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def m(x) -> Decimal:
    return Decimal(str(x))
