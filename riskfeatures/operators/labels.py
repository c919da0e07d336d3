"""From hand-kept watch lists to labelled users.

Watch-list cells are free text; they are cut into tokens, each token is tested as a
trading login, an email and a numeric user id, and matching accounts and profiles give
the flagged users.  Flagged users become positives; a repeatable hash sample of recent,
unflagged signups becomes negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeatures.functions.identifiers import is_email, is_login, is_user_id, split_tokens
from riskfeatures.functions.sampling import hash_draw
from riskfeatures.operators.common import never_broadcast

JOINED_FROM = "2022-01-01"
FRACTION = 0.05
SEED = 42


def audit_token_split(watchlists: DataFrame) -> DataFrame:
    """Every raw cell beside the array of tokens it splits into (NULL cell, NULL array)."""
    return watchlists.select("list_name", "loginid", split_tokens(F.col("loginid")).alias("tokens"))


def watchlist_tokens(watchlists: DataFrame) -> DataFrame:
    """Distinct tokens over all lists; blank and NULL cells give none."""
    return watchlists.select(F.explode(split_tokens(F.col("loginid"))).alias("loginid")).distinct()


def tokens_by_list(watchlists: DataFrame) -> DataFrame:
    """Each list's distinct tokens with the number of its cells that hold them.

    Repeated cells each count; a cell that holds a token twice counts once.
    """
    tokens = F.explode(F.array_distinct(split_tokens(F.col("loginid")))).alias("loginid")
    return watchlists.select("list_name", tokens).groupBy("list_name", "loginid").agg(F.count(F.lit(1)).alias("cells"))


def classify_identifiers(tokens: DataFrame) -> DataFrame:
    """Three independent tests per token: login, email, user id."""
    t = F.col("loginid")
    return tokens.select(
        "loginid", is_login(t).alias("is_login"), is_email(t).alias("is_email"), is_user_id(t).alias("is_user_id")
    )


def token_matches(tokens: DataFrame, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each token that matches a login, an account email or a user id, with the user: ``loginid, binary_user_id``.

    Accounts are scanned once: each account offers its login and its email as match
    keys, tagged by kind, and one equi-join against the (small) classified token table
    resolves both.  User-id tokens are kept only when they are the plain decimal form of
    a number, so the profile join runs on the numeric key and '01000001' matches nobody.
    The user is NULL where an account names none.
    """
    classified = classify_identifiers(tokens)
    wanted = classified.select(
        F.explode(
            F.array(
                F.when(F.col("is_login"), F.struct(F.lit("login").alias("kind"), F.col("loginid").alias("key"))),
                F.when(F.col("is_email"), F.struct(F.lit("email").alias("kind"), F.col("loginid").alias("key"))),
            )
        ).alias("m")
    ).where(F.col("m").isNotNull()).select("m.kind", "m.key")
    offered = accounts.select(
        "binary_user_id",
        F.explode(
            F.array(
                F.struct(F.lit("login").alias("kind"), F.col("loginid").alias("key")),
                F.struct(F.lit("email").alias("kind"), F.col("email").alias("key")),
            )
        ).alias("m"),
    ).select("binary_user_id", "m.kind", "m.key").where(F.col("key").isNotNull())
    by_account = offered.join(wanted.distinct(), ["kind", "key"], "inner").select(F.col("key").alias("loginid"), "binary_user_id")

    ids = (
        classified.where(F.col("is_user_id"))
        .select("loginid", F.col("loginid").cast("long").alias("binary_user_id"))
        .where(F.col("binary_user_id").cast("string") == F.col("loginid"))
    )
    by_id = ids.join(never_broadcast(profiles.select("binary_user_id")), "binary_user_id", "left_semi").select("loginid", "binary_user_id")
    return by_account.unionByName(by_id)


def flagged_users(tokens: DataFrame, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct users reached by a login, account-email or user-id token."""
    return token_matches(tokens, accounts, profiles).select("binary_user_id").distinct()


def sample_negatives(
    profiles: DataFrame, flagged: DataFrame, fraction: float = FRACTION, joined_from: str = JOINED_FROM, seed: int = SEED
) -> DataFrame:
    """Drawn, unflagged profiles that joined on or after ``joined_from``."""
    drawn = profiles.where(
        (F.col("user_date.joined") >= F.to_date(F.lit(joined_from))) & hash_draw(F.col("binary_user_id"), fraction, str(seed))
    ).select("binary_user_id")
    return drawn.join(flagged.where(F.col("binary_user_id").isNotNull()), "binary_user_id", "left_anti")


def label_sample(
    flagged: DataFrame,
    profiles: DataFrame,
    fraction: float = FRACTION,
    joined_from: str = JOINED_FROM,
    seed: int = SEED,
    filter_positives: bool = False,
) -> DataFrame:
    """Flagged users labelled 1 plus a repeatable sample of recent unflagged signups labelled 0.

    With ``filter_positives`` the join-date floor applies to positives too, so the join
    date no longer reveals the label; excluded positives do not become negatives.
    """
    positives = flagged
    if filter_positives:
        recent = profiles.where(F.col("user_date.joined") >= F.to_date(F.lit(joined_from))).select("binary_user_id")
        positives = flagged.join(never_broadcast(recent), "binary_user_id", "left_semi")
    pos = positives.select("binary_user_id", F.lit(1).cast("long").alias("label"))
    neg = sample_negatives(profiles, flagged, fraction, joined_from, seed).select(
        "binary_user_id", F.lit(0).cast("long").alias("label")
    )
    return pos.unionByName(neg)


def training_dataset(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Signup features of every labelled user with a profile, then its label."""
    return features.join(labels, "binary_user_id", "inner").select(*features.columns, "label")
