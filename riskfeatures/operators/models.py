"""Fraud scores from Spark ML pipelines.

Labels come from the filtered label sample (the join-date floor applies to positives
too, so join date cannot give the label away).  A labelled user is held out from fitting
by a hash of its id, so the split is the same on every run and partitioning.  Each model is
a standard pipeline - assemble numeric features, scale, logistic regression - fitted
once and saved; scoring a later run loads the saved model instead of refitting.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeatures.functions.sampling import hash_draw
from riskfeatures.operators.common import never_broadcast
from riskfeatures.sources.sinks import table_is_complete

HOLDOUT_FRACTION = 0.2
HOLDOUT_SALT = "holdout"
SEED = 42
ROWS_PER_TASK = 50_000  # training rows read by one task; a hundred features of each take 40 MB

SIGNUP_NUMERIC = [
    "email_verified", "has_social_signup", "is_affiliated", "is_pa", "is_affiliate", "has_trade", "has_deposit",
    "has_withdrawal", "count_real_bo_accounts", "count_crypto_bo_accounts", "count_fiat_bo_accounts",
    "same_joined_birth", "count_real_mt5_login",
]
TOTAL_MONEY = ["bo_turnover_usd", "bo_winning_turnover_usd", "bo_pnl_usd", "deposit_usd", "withdrawal_usd", "mt5_pnl_usd"]
TOTAL_COUNTS = ["bo_win_count", "bo_contract_count", "deposit_count", "withdrawal_count", "mt5_win_count", "mt5_number_of_trades"]


def held_out(user: Column) -> Column:
    return hash_draw(user, HOLDOUT_FRACTION, HOLDOUT_SALT)


def signed_log(c: Column) -> Column:
    """sign(x) * log(1 + |x|): money spans orders of magnitude and may be negative."""
    x = F.coalesce(c.cast("double"), F.lit(0.0))
    return F.signum(x) * F.log1p(F.abs(x))


def _ratio(a: str, b: str) -> Column:
    return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))


def signup_feature_columns(df: DataFrame) -> DataFrame:
    """Numeric model inputs from signup features (email-domain popularity with a presence flag)."""
    return df.select(
        "binary_user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"f_{c}") for c in SIGNUP_NUMERIC],
        F.coalesce("domain_popularity", F.lit(0.0)).alias("f_domain_popularity"),
        F.col("domain_popularity").isNull().cast("double").alias("f_no_domain"),
        F.col("residence").isNull().cast("double").alias("f_no_residence"),
    )


def totals_feature_columns(df: DataFrame, prefixes: tuple[str, ...] = ("bo_", "deposit", "withdrawal", "mt5_", "card")) -> DataFrame:
    """Numeric model inputs from per-user totals: signed logs of money, logs of counts, ratios."""
    def keep(c: str) -> bool:
        return c.startswith(prefixes)

    cols = [signed_log(F.col(c)).alias(f"f_{c}") for c in TOTAL_MONEY if keep(c)]
    cols += [F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(f"f_{c}") for c in TOTAL_COUNTS if keep(c)]
    if keep("bo_"):
        cols += [_ratio("bo_win_count", "bo_contract_count").alias("f_bo_win_rate"),
                 _ratio("bo_pnl_usd", "bo_turnover_usd").alias("f_bo_margin")]
    if keep("mt5_"):
        cols.append(_ratio("mt5_win_count", "mt5_number_of_trades").alias("f_mt5_win_rate"))
    if keep("deposit") and keep("withdrawal"):
        cols.append(_ratio("withdrawal_usd", "deposit_usd").alias("f_cash_out_ratio"))
    if keep("card"):
        cols.append(F.coalesce("card_issuer_popularity", F.lit(1.0)).cast("double").alias("f_card_issuer_popularity"))
    return df.select("binary_user_id", *cols)


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def fit_or_load(spark: SparkSession, features: DataFrame, labels: DataFrame, model_path: str) -> PipelineModel:
    """Load the saved pipeline at ``model_path``, or fit it on the labelled, non-held-out users and save it.

    The training rows are read many times (scaling, every step of the regression), so they are kept while the
    model is fitted.  Each step runs one task per partition and every task reports to the driver, so the rows are
    first dealt into as few partitions as their number needs.
    """
    if table_is_complete(spark, f"{model_path}/metadata"):
        return PipelineModel.load(model_path)
    labelled = never_broadcast(features).join(labels.where("binary_user_id IS NOT NULL"), "binary_user_id").where(~held_out(F.col("binary_user_id")))
    sizes = class_sizes(labelled)
    tasks = math.ceil(sum(sizes.values()) / ROWS_PER_TASK) or 1
    rows = balanced(labelled, sizes).repartition(tasks, "binary_user_id").persist()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_names(features), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=0.0,
                           standardization=False, weightCol="_w"),
    ])
    pipeline.fit(rows).write().overwrite().save(model_path)
    rows.unpersist()
    return PipelineModel.load(model_path)


def class_sizes(rows: DataFrame) -> dict[int, int]:
    """Number of rows per label, the only values brought to the driver."""
    return {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}


def balanced(rows: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Labelled rows with weights that give each class half of the total; flagged users are rare."""
    total = float(sum(sizes.values()))
    weight = F.lit(1.0)
    for label, n in sizes.items():
        weight = F.when(F.col("label") == label, F.lit(total / (2.0 * n))).otherwise(weight)
    return rows.withColumn("_w", weight).withColumn("label", F.col("label").cast("double"))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select("binary_user_id", vector_to_array("probability")[1].alias("score"))


def holdout_auc(scores: DataFrame, labels: DataFrame) -> tuple[float | None, int, int]:
    """ROC AUC of score against label over held-out labelled users, and the two class sizes."""
    rows = scores.join(labels, "binary_user_id").where(held_out(F.col("binary_user_id"))).select(
        F.col("score").alias("rawPrediction"), F.col("label").cast("double").alias("label")
    )
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    pos, neg = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not pos or not neg:
        return None, pos, neg
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC").evaluate(rows)
    return auc, pos, neg


ACTIONS = ("deposit", "trade", "withdrawal")


def action_states(actions: tuple[str, ...] = ACTIONS) -> list[str]:
    """Every non-empty mix of actions, written as its sorted members joined by '+'."""
    return ["+".join(c) for n in range(1, len(actions) + 1) for c in combinations(sorted(actions), n)]


def sequence_feature_columns(transitions: DataFrame) -> DataFrame:
    """Per user: log-count and share of each (from, to) state transition, and the mean gap between active days.

    One grouping with a conditional sum per possible transition (the states are the
    seven mixes of three actions), so no pivot pass or join is needed.
    """
    states = action_states()
    pairs = [(a, b) for a in states for b in states]
    per_pair = [
        F.sum(F.when((F.col("from_state") == a) & (F.col("to_state") == b), F.col("transitions")).otherwise(F.lit(0))).alias(f"_t{i}")
        for i, (a, b) in enumerate(pairs)
    ]
    g = transitions.groupBy("binary_user_id").agg(
        *per_pair,
        (F.sum(F.col("mean_gap_days") * F.col("transitions")) / F.sum("transitions")).alias("gap"),
        F.sum("transitions").alias("steps"),
    )
    counts = [F.log1p(F.col(f"_t{i}").cast("double")).alias(f"f_{i}") for i in range(len(pairs))]
    shares = [(F.col(f"_t{i}").cast("double") / F.col("steps").cast("double")).alias(f"f_share_{i}") for i in range(len(pairs))]
    return g.select(
        "binary_user_id", *counts, *shares,
        F.log1p(F.col("gap")).alias("f_gap"), F.log1p(F.col("steps").cast("double")).alias("f_steps"),
    )
