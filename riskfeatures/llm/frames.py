"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has written and no longer reads, on whatever file system it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name, for a temporary column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def row_slices(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Consecutive row ranges whose sizes add up to at most ``limit``, or of one larger row."""
    begin = end = total = 0
    for end, size in enumerate(sizes):
        if end > begin and total + size > limit:
            yield slice(begin, end)
            begin, total = end, 0
        total += size
        end += 1
    if end > begin:
        yield slice(begin, end)


def in_order_by(df: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """``df`` with all rows of a key in one partition, one after the other in the given order.

    The session's number of shuffle partitions is kept, so that rows of few bytes are
    not merged into one task; tasks read the rows as a stream, whatever a key's size.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key).sortWithinPartitions(key, *order)
