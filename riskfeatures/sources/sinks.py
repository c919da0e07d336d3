"""Writing result tables so that reruns replace them and stopped runs can resume.

Spark's Parquet writer commits a folder atomically per job and leaves a ``_SUCCESS``
marker; a stage counts as complete only when that marker exists, so a run stopped midway
rewrites the half-written stage instead of trusting it.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskfeatures.session import shared_dir


def _code_fingerprint() -> str:
    """Digest of the code that builds tables, so that saved stages follow code changes."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for package in ("functions", "operators", "plans", "sources"):
        for path in sorted((root / package).rglob("*.py")):
            digest.update(path.relative_to(root).as_posix().encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


CODE_FINGERPRINT = _code_fingerprint()


def run_key(*parts: object) -> str:
    """Short stable name for a run's folder: its inputs, its parameters and the library code.

    Resumable stages and saved models are reused only by a run of the same code on the same inputs
    with the same parameters.
    """
    return hashlib.sha1("|".join([CODE_FINGERPRINT, *[str(p) for p in parts]]).encode()).hexdigest()[:12]


def state_key(version: int, *parts: object) -> str:
    """Short stable name for a folder whose table is carried on from run to run.

    Streams and refreshed tables must find their state again after any code change, so only a
    ``version`` that is raised by hand, when the stored form changes, starts them anew.
    """
    return hashlib.sha1("|".join([f"v{version}", *[str(p) for p in parts]]).encode()).hexdigest()[:12]


def stage_path(spark: SparkSession, job: str, key: str, table: str) -> str:
    return f"{shared_dir(spark)}/riskfeatures/{job}/{key}/{table}"


def _fs_for(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def table_is_complete(spark: SparkSession, path: str) -> bool:
    fs, hpath, jvm = _fs_for(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (never appends).

    ``sort_by`` orders rows within each task's files, so Parquet row groups carry narrow
    min/max ranges on those columns and later reads filtering on them skip row groups.
    """
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
