"""Most frequent value per group, computed exactly and repeatably.

The value on most rows wins, NULL counting as a value; ties go to NULL, then to the
smallest value in binary order.  Two aggregations, both with map-side partial combine,
so a key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dominant_among(value: str, rows: str) -> Column:
    """Aggregate over pre-counted rows (``rows`` = the value's row count in the group)."""
    order = F.struct((-F.col(rows)).alias("n"), F.col(value).isNotNull().alias("present"), F.col(value).alias("v"))
    return F.min_by(F.col(value), order)


def dominant_value(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    counted = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(dominant_among(column, "_n").alias(alias))
