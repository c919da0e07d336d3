"""Watch lists kept outside the warehouse, exported one by one.

Each hand-kept list is one free-text column, and every list names that column differently.  People keep
these lists, so they are small and some exports are missing or broken.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS = "loginid string"
REPORT = "list_name string, path string, error string"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The cells of one export as ``loginid``: Parquet if the path says so, else quoted text below a header.

    Commas outside quotes belong to the cell, since there is one column; quoted cells may hold line breaks.
    """
    if path.rstrip("/").endswith(".parquet"):
        found = spark.read.parquet(path)
        return found.select(F.col(f"`{found.columns[0]}`").cast("string").alias("loginid"))
    reader = spark.read.schema(CELLS).option("header", True).option("multiLine", True).option("sep", "\x01")
    return reader.option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def load_exports(spark: SparkSession, exports: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """``list_name, loginid`` for all cells of the readable exports, and a report on every export.

    Each export is read through once to find those that fail; ``error`` is null for the others.
    """

    def failure(path: str) -> str | None:
        try:
            read_export(spark, path).write.format("noop").mode("overwrite").save()
        except (PySparkException, Py4JJavaError) as error:
            return str(error).split("\n", 1)[0] or type(error).__name__
        return None

    with ThreadPoolExecutor(8) as pool:
        errors = dict(zip(exports, pool.map(failure, exports.values()), strict=True))
    cells = spark.createDataFrame([], f"list_name string, {CELLS}")
    for name, path in exports.items():
        if errors[name] is None:
            cells = cells.unionByName(read_export(spark, path).select(F.lit(name).alias("list_name"), "loginid"))
    return cells, spark.createDataFrame([(name, path, errors[name]) for name, path in exports.items()], REPORT)
