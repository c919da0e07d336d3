"""Jobs that save their stages as tables: rerunnable, resumable and never appending.

Every stage is written under the cluster's shared folder (``spark.checkpoint.dir``) in a
folder named after the job, its inputs and its parameters.  A stage counts as complete
only once Spark committed it (``_SUCCESS``); a rerun skips complete stages and rewrites
any half-written one, and later stages read the saved table of the stage before, which
also cuts long lineages.  Each run ends with a report of row counts per stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfeatures.sources.sinks import run_key, stage_path, table_is_complete, write_table

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


Stage = tuple[str, Callable[[dict[str, DataFrame]], DataFrame], list[str] | None]


def save_stages(
    spark: SparkSession,
    job: str,
    key: str,
    stages: list[Stage],
    resume: bool = True,
    replace: str | None = None,
    sort_by: list[str] | None = ("binary_user_id",),
) -> dict[str, DataFrame]:
    """Build each ``(name, build, partition_by)`` stage in order, reusing complete ones, and return the saved tables.

    ``build`` receives the saved tables of the earlier stages.  The stage named by ``replace`` is built anew even if
    it is complete.  Stages holding ``sort_by`` columns are written sorted by them within files (user id by
    default, the key later jobs filter and join on).
    """
    saved: dict[str, DataFrame] = {}
    for name, build, partition_by in stages:
        path = stage_path(spark, job, key, name)
        if name == replace or not (resume and table_is_complete(spark, path)):
            df = build(saved)
            order = [c for c in (sort_by or []) if c in df.columns]
            write_table(df, path, partition_by, order or None)
        saved[name] = spark.read.parquet(path)
    return saved


def run_stages(spark: SparkSession, job: str, key: str, stages: list[Stage], resume: bool = True) -> tuple[dict[str, DataFrame], DataFrame]:
    """Save all stages; also returns the run report ``(table_name, rows)``, which is saved beside them."""
    saved = save_stages(spark, job, key, stages, resume)
    counts = [(name, table.count()) for name, table in saved.items()]
    report = spark.createDataFrame(counts, REPORT_SCHEMA)
    write_table(report.coalesce(1), stage_path(spark, job, key, "_report"))
    return saved, report


def month_column(date_col: str = "date") -> F.Column:
    return F.trunc(F.col(date_col), "month").alias("month")


def job_key(data_dir: str, **params: object) -> str:
    return run_key(data_dir, *[f"{k}={v}" for k, v in sorted(params.items())])
