"""How much each feature of a training table tells about the label on its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DESCRIPTIVE = ("binary_user_id", "residence", "gender", "email", "label")


def _number(dataset: DataFrame, name: str) -> Column:
    """A column's values as numbers in the same order."""
    column = F.col(name)
    return (F.unix_date(column) if dataset.schema[name].dataType.typeName() == "date" else column).cast("double")


def feature_leak_report(dataset: DataFrame) -> DataFrame:
    """One row per feature: ``feature, missing_flagged, missing_unflagged, auc``.

    ``auc`` is the chance that a flagged user has a higher value than an unflagged one, ties counting half and missing
    values left out.  Near 0 or 1 it hints at a leak; 0.5 says nothing.  Users are counted per value before
    anything is ranked, so the ranking sees as many rows as a feature has different values: days, small counts and
    rounded shares.  Results that nothing supports are null.
    """
    names = [c for c in dataset.columns if c not in DESCRIPTIVE]
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), _number(dataset, n).alias("value")) for n in names]))
    counted = dataset.select("label", each.alias("f")).groupBy("f.feature", "f.value").agg(
        F.count_if(F.col("label") == 1).alias("flagged"), F.count_if(F.col("label") == 0).alias("others")
    )
    lower = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    known, missing = F.col("value").isNotNull(), F.col("value").isNull()
    # Missing values sort first; they are no competitors, so they count as none below.
    below = F.coalesce(F.sum(F.when(known, F.col("others"))).over(lower), F.lit(0))
    wins = (F.col("flagged") * (2 * below + F.col("others"))).cast("decimal(38,0)")

    def total(side: str, which: Column) -> Column:
        return F.sum(F.when(which, F.col(side)).otherwise(0)).cast("double")

    def share_missing(side: str) -> Column:
        return F.try_divide(total(side, missing), F.sum(side).cast("double"))

    report = counted.withColumn("wins", wins).groupBy("feature").agg(
        share_missing("flagged").alias("missing_flagged"), share_missing("others").alias("missing_unflagged"),
        F.try_divide(F.sum(F.when(known, F.col("wins"))).cast("double"), 2 * total("flagged", known) * total("others", known)).alias("auc"),
    )
    listed = dataset.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return listed.join(report, "feature", "left")
