"""Keep the daily summary as a stored table and merge new and changed days into it.

The table lives in a folder of versions, each holding only the months it rewrote, plus a
manifest per committed version.  A refresh to ``end``:

1. returns the table as it is if it covers ``end`` and no input file changed since;
2. compares a digest of every input day with the stored one to find changed days, however old;
3. compares the users' measures on those days with the stored ones to find changed users;
4. recomputes running totals of the changed users from the first changed day on, and of
   everyone else for new days only, continuing the totals that were stored before;
5. writes the months that hold new or changed rows as a new version and commits it with a manifest.

A refresh stopped before the commit leaves the previous manifest, and so the previous
table, in force.
"""

from __future__ import annotations

import json
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfeatures.functions.numeric import money
from riskfeatures.functions.timeutil import utc_date
from riskfeatures.operators import activity
from riskfeatures.sources.sinks import table_is_complete
from riskfeatures.sources.tables import Tables, table_path, table_version

STATE_VERSION = 1  # raise when the stored form changes
START = "2022-01-01"
INPUTS = ("bo_pnl", "payments", "mt5_deals", "mt5_accounts", "fx_rates")
MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("covered_end", T.StringType()),
    T.StructField("months", T.StringType()),
    T.StructField("inputs", T.StringType()),
])
PRESENT = {"bo": "bo_turnover_usd", "cash": "deposit_count", "mt5": "mt5_contract_count"}
KEYS = ["binary_user_id", "date"]


def latest_manifest(spark: SparkSession, root: str) -> dict | None:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root}/_manifest")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    for name in sorted((n for n in names if n.isdigit()), reverse=True):
        if table_is_complete(spark, f"{root}/_manifest/{name}"):
            row = spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/_manifest/{name}").first()
            return {**row.asDict(), "months": json.loads(row["months"])}
    return None


def read_summary(spark: SparkSession, root: str, manifest: dict | None) -> DataFrame | None:
    if not manifest or not manifest["months"]:
        return None
    paths = [f"{root}/v={version}/month={month}" for month, version in sorted(manifest["months"].items())]
    return spark.read.parquet(*paths).select(*activity.SUMMARY_COLUMNS)


def day_digests(tables: Tables) -> DataFrame:
    """Number and hash sum of the rows behind every day of each source.

    Only these few rows are compared to find changed days.  A rate serves the deals of the next day;
    a changed account may own deals of any day, so accounts count for the day null.
    """
    days = {
        "bo_pnl": ("bo", F.col("sell_txn_date")),
        "payments": ("cash", utc_date(F.col("transaction_time"))),
        "mt5_deals": ("mt5", F.col("deal_date")),
        "fx_rates": ("mt5", F.date_add("rate_date", 1)),
        "mt5_accounts": ("mt5", F.lit(None).cast("date")),
    }
    parts = []
    for name, (source, day) in days.items():
        table = tables.get(name)
        rows = table.select(F.lit(name).alias("input"), F.lit(source).alias("source"), day.alias("date"), F.xxhash64(*table.columns).alias("hash"))
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts).groupBy("input", "source", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("hash").cast("decimal(38,0)")).alias("digest")
    )


def changed_days(before: DataFrame, now: DataFrame) -> dict[str, list[date] | None]:
    """Days of each source on which its inputs differ; None stands for every day."""
    both = before.withColumn("side", F.lit(1)).unionByName(now.withColumn("side", F.lit(-1)))
    differing = both.groupBy("input", "source", "date", "rows", "digest").agg(F.sum("side").alias("side")).where("side != 0")
    found: dict[str, list[date] | None] = {}
    for row in differing.select("source", "date").distinct().collect():  # at most one row per calendar day and source
        if row["date"] is None:
            found[row["source"]] = None
        elif found.setdefault(row["source"], []) is not None:
            found[row["source"]].append(row["date"])
    return found


def _measures(rows: DataFrame, source: str) -> DataFrame:
    return rows.select(*KEYS, *[
        (money(F.col(m)) if m.endswith("_usd") else F.col(m).cast("long")).alias(m) for m in activity.SOURCE_MEASURES[source]
    ])


def changed_users(current: DataFrame, sources: dict[str, DataFrame], days: dict[str, list[date] | None], covered: str) -> DataFrame:
    """Users whose measures of a stored day differ from the inputs, with their first such day."""
    parts = []
    for source, listed in days.items():
        wanted = F.col("date") < F.to_date(F.lit(covered))
        if listed is not None:
            wanted = wanted & F.col("date").isin(listed)
        stored = _measures(current.where(wanted & F.col(PRESENT[source]).isNotNull()), source)
        fresh = _measures(sources[source].where(wanted), source)
        both = stored.withColumn("side", F.lit(1)).unionByName(fresh.withColumn("side", F.lit(-1)))
        parts.append(both.groupBy(*stored.columns).agg(F.sum("side").alias("side")).where("side != 0").select(*KEYS))
    return reduce(DataFrame.unionByName, parts).groupBy("binary_user_id").agg(F.min("date").alias("first"))


def _of(rows: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """Rows of these users (``left_semi``) or of all others (``left_anti``); the missing user is one too."""
    listed = users.select(F.col("binary_user_id").alias("_user"))
    return rows.join(listed, rows["binary_user_id"].eqNullSafe(listed["_user"]), how)


def _last_totals(rows: DataFrame, source: str) -> DataFrame:
    """Per user, the date and running totals of its latest row where ``source`` is present."""
    totals = [f"cumulative_{m}" for m in activity.SOURCE_MEASURES[source]]
    present = rows.where(F.col(PRESENT[source]).isNotNull()) if PRESENT[source] in rows.columns else rows
    last = present.groupBy("binary_user_id").agg(F.max_by(F.struct("date", *totals), F.col("date")).alias("s"))
    return last.select("binary_user_id", "s.date", *[F.col(f"s.{c}").alias(c) for c in totals])


def refresh_daily_summary(spark: SparkSession, tables: Tables, root: str, end: str = "2022-09-01", start: str = START) -> DataFrame:
    """Bring the stored summary at ``root`` up to ``end`` (exclusive) and up to its inputs, and return it.

    Each version also stores every user's latest running totals per source, so a refresh without
    changed days reads those and the new days only.
    """
    manifest = latest_manifest(spark, root)
    current = read_summary(spark, root, manifest)
    inputs = json.dumps([table_version(spark, table_path(tables.data_dir, name)) for name in INPUTS])
    covered = manifest["covered_end"] if manifest else start
    if manifest and covered >= end and manifest["inputs"] == inputs:
        return current
    end, version = max(end, covered), manifest["version"] + 1 if manifest else 1
    digests = f"{root}/digests/v={version}"
    if manifest and manifest["inputs"] == inputs:
        spark.read.parquet(f"{root}/digests/v={manifest['version']}").write.mode("overwrite").parquet(digests)
    else:
        day_digests(tables).coalesce(1).write.mode("overwrite").parquet(digests)

    def sources(since: str) -> dict[str, DataFrame]:
        return activity.daily_sources(
            tables.bo_pnl, tables.payments, tables.mt5_deals, tables.mt5_accounts, tables.fx_rates, since, end
        )

    changed = first = None
    if current is not None and manifest["inputs"] != inputs:
        days = changed_days(spark.read.parquet(f"{root}/digests/v={manifest['version']}"), spark.read.parquet(digests))
        if days:
            path = f"{root}/changed/v={version}"
            changed_users(current, sources(start), days, covered).write.mode("overwrite").parquet(path)
            changed = spark.read.parquet(path)
            first = changed.agg(F.min("first")).first()[0]

    new_days = sources(covered)
    carried = {s: spark.read.parquet(f"{root}/carry/v={manifest['version']}/{s}") for s in new_days} if manifest else None
    kept = current
    if first is None:
        fresh = activity.user_daily_summary_from(new_days, offsets=carried)
        prior = carried
    else:
        since = F.to_date(F.lit(first.isoformat()))
        redone = {s: _of(rows, changed, "left_semi") for s, rows in sources(first.isoformat()).items()}
        stored = _of(current, changed, "left_semi").where(F.col("date") < since)
        before = {s: _last_totals(stored, s) for s in redone}
        others = {s: _of(rows, changed, "left_anti") for s, rows in new_days.items()}
        carried = {s: _of(rows, changed, "left_anti") for s, rows in carried.items()}
        fresh = activity.user_daily_summary_from(redone, offsets=before).unionByName(
            activity.user_daily_summary_from(others, offsets=carried)
        )
        prior = {s: before[s].unionByName(carried[s]) for s in before}
        kept = _of(current, changed, "left_anti").unionByName(stored)

    first_month = min(date.fromisoformat(covered), first or date.max).replace(day=1).isoformat()
    rows = fresh if kept is None else kept.where(F.col("date") >= F.to_date(F.lit(first_month))).unionByName(fresh)
    out = f"{root}/v={version}"
    by_month = rows.withColumn("month", F.trunc("date", "month").cast("string"))
    by_month.write.mode("overwrite").partitionBy("month").parquet(out)
    written = spark.read.schema(by_month.schema).parquet(out)
    for source in new_days:
        latest = _last_totals(written, source)
        if prior is not None:
            latest = _last_totals(prior[source].unionByName(latest), source)
        latest.write.mode("overwrite").parquet(f"{root}/carry/v={version}/{source}")
    months = {m: v for m, v in (manifest["months"] if manifest else {}).items() if m < first_month}
    months.update({str(r["month"]): version for r in written.select("month").distinct().collect()})
    record = spark.createDataFrame([(version, end, json.dumps(months, sort_keys=True), inputs)], MANIFEST_SCHEMA)
    record.coalesce(1).write.mode("overwrite").json(f"{root}/_manifest/{version:06d}")
    return read_summary(spark, root, latest_manifest(spark, root))
