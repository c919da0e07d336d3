"""Streaming sources and result tables that are kept by key.

A keyed table holds one row per key.  Every micro-batch writes the new rows of the keys it changed
under its epoch number, so a batch that is replayed after a failure replaces itself.  Every few epochs,
and when a run ends, all of them are merged into a snapshot: readers then scan plain rows
instead of ranking every batch ever written.  Together with the query's checkpoint this gives
exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeatures.sources.sinks import table_is_complete
from riskfeatures.sources.tables import SCHEMAS, table_path

COMPACT_EVERY = 20  # epochs after which a running stream merges its batches


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an input table with its declared schema (no inference).

    The table is either a folder of Parquet files (``<name>.parquet/``), the usual landing
    layout for a stream, or a single ``<name>.parquet`` file, streamed by watching its
    parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    fs, folder = _location(spark, path)
    if fs.exists(folder) and fs.getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _location(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def complete_epochs(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written ``epoch=<n>`` folders under ``path``, in order."""
    fs, folder = _location(spark, path)
    if not fs.exists(folder):
        return []
    numbers = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(folder) if s.getPath().getName().startswith("epoch=")]
    return sorted(n for n in numbers if table_is_complete(spark, f"{path}/epoch={n}"))


class KeyedTable:
    """A stored table with one current row per key; null keys are values like any other."""

    def __init__(self, path: str, keys: list[str]):
        self.path, self.keys = path, keys

    def _parts(self, spark: SparkSession, before: int | None) -> tuple[list[int], list[int]]:
        """Epochs of the newest snapshot (one or none) and of the batches after it, all before ``before``."""
        snapshots, batches = ([n for n in complete_epochs(spark, f"{self.path}/{kind}") if before is None or n < before] for kind in ("snapshots", "batches"))
        newest = snapshots[-1:]
        return newest, [n for n in batches if not newest or n > newest[0]]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Current rows, or those that stood before an epoch; None before the first one."""
        snapshot, batches = self._parts(spark, before)
        rows = spark.read.parquet(f"{self.path}/snapshots/epoch={snapshot[0]}") if snapshot else None
        if not batches:
            return rows
        updates = None if rows is None else rows.withColumn("_at", F.lit(-1).cast("long"))
        for epoch in batches:
            batch = spark.read.parquet(f"{self.path}/batches/epoch={epoch}").withColumn("_at", F.lit(epoch).cast("long"))
            updates = batch if updates is None else updates.unionByName(batch)
        columns = [c for c in updates.columns if c != "_at"]
        return updates.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), "_at").alias("_row")).select("_row.*")

    def write(self, batch: DataFrame, epoch: int) -> None:
        """Store the new rows of the keys that an epoch changed."""
        batch.write.mode("overwrite").parquet(f"{self.path}/batches/epoch={epoch}")
        if len(self._parts(batch.sparkSession, None)[1]) >= COMPACT_EVERY:
            self.compact(batch.sparkSession)

    def compact(self, spark: SparkSession) -> None:
        """Merge all batches into a new snapshot, unless there are none since the last one."""
        _, batches = self._parts(spark, None)
        if batches:
            self.read(spark).write.mode("overwrite").parquet(f"{self.path}/snapshots/epoch={batches[-1]}")


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str, mode: str = "update") -> None:
    """Hand every micro-batch of what is available to ``handle``, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def maintain(stream: DataFrame, table: KeyedTable, checkpoint: str, name: str) -> DataFrame:
    """Bring a keyed table up to date with an update-mode aggregation and return it."""
    run_batches(stream, table.write, checkpoint, name)
    table.compact(stream.sparkSession)
    return table.read(stream.sparkSession)
