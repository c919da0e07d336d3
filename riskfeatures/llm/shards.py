"""Contiguous shards of nearly equal byte size, from global prefix sums.

Rows are put in global order of ``doc_id`` by a range partitioning of a few numbers per row
(never the text).  Each partition's total gives the offset of the next one, so a row's global
position is its partition's offset plus a running sum inside the partition, and no step
sees all rows in one task.  Shards are cut where the position passes equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.llm.frames import spare_name
from riskfeatures.session import shared_dir

ROW_OVERHEAD = 8  # bytes a row takes besides its text


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``slot`` numbers a shard's rows from 0 without gaps, in order of ``doc_id`` (rows without
    an id come first; repeated ids in input order).  A row belongs to the shard in which
    its middle byte falls, so a shard misses its target by at most half a row at either
    end.  A null text takes no bytes.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("seq"),
    )
    ranged = sized.repartitionByRange("doc_id", "seq").withColumn("part", F.spark_partition_id()).checkpoint()

    # One row per partition from here to ``offsets``.
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    so_far = Window.partitionBy("part").orderBy("doc_id", "seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumns({"end": F.sum("size").over(so_far), "row": F.count(F.lit(1)).over(so_far)}).join(
        F.broadcast(offsets), "part"
    ).select(
        "doc_id", "size", "text_crc32",
        (F.col("rows_before") + F.col("row")).alias("row"),
        F.floor((F.col("bytes_before") + F.col("end") - F.col("size") / 2) * shards / F.col("all_bytes")).cast("int").alias("shard"),
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write ``docs`` under ``path``, one folder per shard, rows in slot order within each file.

    A shard is spread over several files by slot, so its size is not bound to one task.
    ``doc_id`` must be unique and not null here.
    """
    shard, slot = spare_name(docs, "shard"), spare_name(docs, "slot")
    plan = assign_shards(docs, shards).select("doc_id", F.col("shard").alias(shard), F.col("slot").alias(slot))
    docs.join(plan, "doc_id").repartitionByRange(shard, slot).sortWithinPartitions(shard, slot).drop(slot).write.partitionBy(shard).parquet(path)
