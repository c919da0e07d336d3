"""Groups of users who copy each other's trades."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.operators.components import connected_components


def stakes_per_asset_day(login_trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """What each user staked per day and asset with real money, over all of the user's logins."""
    real = accounts.where(~F.col("loginid").startswith("VRTC") & F.col("binary_user_id").isNotNull()).select("loginid", "binary_user_id")
    staked = login_trades.where("turnover_usd IS NOT NULL").join(real, "loginid")
    return staked.groupBy("binary_user_id", F.col("trade_date").alias("date"), "asset").agg(F.sum("turnover_usd").alias("stake")).where("stake > 0")


def _alike(tolerance: float) -> Column:
    return F.least("u_stake", "v_stake") >= F.greatest("u_stake", "v_stake") * F.lit(str(1 - tolerance)).cast("decimal(9,6)")


def candidate_pairs(stakes: DataFrame, tolerance: float = 0.1, min_trades: int = 3, min_share: float = 0.5) -> DataFrame:
    """Pairs of users that may have enough trades alike, among them every pair that has: ``u, v, u_trades``.

    Both users order their trades alike, those on rarely traded asset-days first.  The first two trades that
    they share then have all other shared ones behind them, so they lie in an early part of either list whose length
    follows from the number needed.  Only those parts are joined, on stakes in bands as wide as the tolerance, each
    with its two neighbours.  The many pairs that meet there only once, by chance, are left out.
    """
    early = min(2, min_trades)
    mine = Window.partitionBy("binary_user_id")
    traders = stakes.groupBy("date", "asset").agg(F.count(F.lit(1)).alias("traders"))
    width = -math.log1p(-tolerance) * (1 + 1e-9)
    ranked = stakes.join(traders, ["date", "asset"]).select(
        "binary_user_id", "date", "asset", "stake",
        F.floor(F.log(F.col("stake").cast("double")) / width).alias("band"),
        F.count(F.lit(1)).over(mine).alias("trades"),
        F.row_number().over(mine.orderBy("traders", "date", "asset")).alias("place"),
    ).where(F.col("trades") >= min_trades)
    needed = F.greatest(F.lit(min_trades), F.ceil(F.col("trades") * min_share))
    fewer = ranked.where(F.col("place") <= F.col("trades") - needed + early).select(
        F.col("binary_user_id").alias("u"), F.col("trades").alias("u_trades"), "date", "asset", F.col("stake").alias("u_stake"),
        F.explode(F.array(*[F.col("band") + n for n in (-1, 0, 1)])).alias("band"),
    )
    more = ranked.where(F.col("place") <= F.col("trades") - min_trades + early).select(
        F.col("binary_user_id").alias("v"), F.col("trades").alias("v_trades"), "date", "asset", F.col("stake").alias("v_stake"), "band"
    )
    met = fewer.join(more, ["date", "asset", "band"]).where("(u_trades, u) < (v_trades, v)").where(_alike(tolerance))
    return met.groupBy("u", "v", "u_trades").agg(F.count(F.lit(1)).alias("met")).where(F.col("met") >= early).drop("met")


def alike_pairs(stakes: DataFrame, tolerance: float = 0.1, min_trades: int = 3, min_share: float = 0.5) -> DataFrame:
    """Pairs of users with enough trades alike: ``u, v, shared``, where ``u`` trades on fewer asset-days.

    Two trades are alike when asset and day are equal and the smaller stake is at most ``tolerance`` below
    the larger.  A pair needs ``min_trades`` of them, and ``min_share`` of all trades of ``u``.
    """
    def of(user: str) -> DataFrame:
        return stakes.select(F.col("binary_user_id").alias(user), "date", "asset", F.col("stake").alias(f"{user}_stake"))

    candidates = candidate_pairs(stakes, tolerance, min_trades, min_share)
    both = candidates.join(of("u"), "u").join(of("v"), ["v", "date", "asset"])
    shared = both.where(_alike(tolerance)).groupBy("u", "v", "u_trades").agg(F.count(F.lit(1)).alias("shared"))
    return shared.where((F.col("shared") >= min_trades) & (F.col("shared") >= F.col("u_trades") * min_share)).select("u", "v", "shared")


def similar_trades(stakes: DataFrame, tolerance: float = 0.1, min_trades: int = 3, min_share: float = 0.5) -> DataFrame:
    """One row per user who trades like another: the group, its size and the user's closest companion.

    Groups join users through any chain of pairs alike and are named after their smallest user id.
    ``most_shared`` is the largest number of trades that the user shares with one other.
    """
    pairs = alike_pairs(stakes, tolerance, min_trades, min_share).checkpoint()
    groups = connected_components(pairs.select("u", "v"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    ends = pairs.select(F.explode(F.array("u", "v")).alias("node"), "shared").groupBy("node").agg(
        F.count(F.lit(1)).alias("companions"), F.max("shared").alias("most_shared")
    )
    return groups.join(sizes, "component").join(ends, "node").select(
        F.col("component").alias("group_id"), F.col("node").alias("binary_user_id"), "group_size", "companions", "most_shared"
    )
