"""Compare fraud scores on the same users, with exact ranks over any number of them.

A rank is a count of everything that comes before.  Scores lie between 0 and 1, so they are dealt into
narrow bands; the few band totals say what lies in lower bands, and a window inside each band does the rest.
No task sorts all users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.operators.common import never_broadcast

BANDS = 4096
TOP_PART = 10  # the highest-scoring tenth of users is looked at


def _banded(scores: DataFrame) -> DataFrame:
    return scores.withColumn("band", F.floor(F.col("score") * BANDS).cast("int"))


def auc(scores: DataFrame) -> DataFrame:
    """Per ``model``, the chance that a user with label 1 scores above one with label 0, ties counting half.

    Equal scores are one row before anything is ranked.  ``auc`` is null when either label is missing.
    """
    tied = _banded(scores).groupBy("model", "band", "score").agg(
        F.sum("label").alias("flagged"), F.sum(1 - F.col("label")).alias("others")
    )
    bands = tied.groupBy("model", "band").agg(F.sum("others").alias("others"))
    below = F.sum("others").over(Window.partitionBy("model").orderBy("band").rowsBetween(Window.unboundedPreceding, -1))
    lower = bands.select("model", "band", F.coalesce(below, F.lit(0)).alias("lower"))
    before = Window.partitionBy("model", "band").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = tied.join(lower, ["model", "band"]).withColumn("below", F.col("lower") + F.coalesce(F.sum("others").over(before), F.lit(0)))
    wins = (F.col("flagged") * (2 * F.col("below") + F.col("others"))).cast("decimal(38,0)")
    pairs = 2 * F.sum("flagged").cast("double") * F.sum("others").cast("double")
    return ranked.groupBy("model").agg(F.try_divide(F.sum(wins).cast("double"), pairs).alias("auc"))


def top_recall(scores: DataFrame, part: int = TOP_PART) -> DataFrame:
    """Per ``model``, the share of flagged users among one ``part``-th of all users (rounded up) with the highest scores.

    Equal scores are ordered by the smaller user id.
    """
    banded = _banded(scores)
    bands = banded.groupBy("model", "band").agg(F.count(F.lit(1)).alias("users"))
    above = F.sum("users").over(Window.partitionBy("model").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("users").over(Window.partitionBy("model"))
    higher = bands.select("model", "band", F.coalesce(above, F.lit(0)).alias("above"), F.ceil(total / part).alias("looked_at"))
    place = F.row_number().over(Window.partitionBy("model", "band").orderBy(F.desc("score"), "binary_user_id"))
    ranked = banded.join(higher.where("above < looked_at"), ["model", "band"], "left").withColumn("place", F.col("above") + place)
    found = F.sum(F.when(F.col("place") <= F.col("looked_at"), F.col("label")).otherwise(0))
    return ranked.groupBy("model").agg(F.try_divide(found.cast("double"), F.sum("label").cast("double")).alias("top_recall"))


def score_report(scores: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """One row per model over the labelled users that every model scored.

    ``model, users, flagged, auc, top_recall``.  Models are listed even when there is no such user.
    """
    compared = labels.where("binary_user_id IS NOT NULL").select("binary_user_id", "label")
    names = list(scores)
    for number, name in enumerate(names):
        score = scores[name].select("binary_user_id", F.col("score").alias(f"s{number}"))
        compared = compared.join(never_broadcast(score), "binary_user_id")
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), F.col(f"s{n}").alias("score")) for n, name in enumerate(names)]))
    long = compared.select("binary_user_id", "label", each.alias("e")).select("binary_user_id", "label", "e.*")
    sizes = compared.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("label"), F.lit(0)).alias("flagged"))
    models = sizes.select(F.explode(F.array(*map(F.lit, names))).alias("model"), "users", "flagged")
    return models.join(auc(long), "model", "left").join(top_recall(long), "model", "left").select(
        "model", "users", "flagged", "auc", "top_recall"
    )
