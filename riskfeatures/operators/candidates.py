"""Unflagged users who show the patterns that the hand-kept watch lists collect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIST_NAME = "candidates for review"


def many_cards(cashier: DataFrame, accounts: DataFrame, more_than: int = 5) -> DataFrame:
    """Users whose logins tried cards of more than so many issuers, approved or not."""
    tried = cashier.where("card_issuer IS NOT NULL").select(F.col("PIN").alias("loginid"), "card_issuer").distinct()
    issuers = tried.join(accounts.select("loginid", "binary_user_id"), "loginid").groupBy("binary_user_id").agg(
        F.count_distinct("card_issuer").alias("evidence")
    )
    return issuers.where(F.col("evidence") > more_than)


def sudden_big_trades(bo_pnl: DataFrame, factor: int = 5, days_before: int = 5) -> DataFrame:
    """Users with days whose options turnover is over ``factor`` times that of any earlier day.

    Only days with at least ``days_before`` earlier trading days count.  A busy user adds one row a day
    to the running maximum.
    """
    days = bo_pnl.groupBy("binary_user_id", F.col("sell_txn_date").alias("date")).agg(F.sum("sum_buy_price_usd").alias("turnover"))
    earlier = Window.partitionBy("binary_user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        "binary_user_id", "turnover", F.max("turnover").over(earlier).alias("highest"), F.count(F.lit(1)).over(earlier).alias("before")
    )
    sudden = known.where((F.col("before") >= days_before) & (F.col("turnover") > factor * F.col("highest")))
    return sudden.groupBy("binary_user_id").agg(F.count(F.lit(1)).alias("evidence"))


def shared_emails(accounts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Users with an account email that also stands on a flagged user's account, with the number of such flagged users.

    Most users have one such email, whose flagged users are simply counted.  Only for users with several are
    the flagged users themselves compared, so an email on very many accounts makes no pairs.
    """
    emails = accounts.select("binary_user_id", F.lower(F.trim("email")).alias("email")).where("email != ''").distinct()
    by_flagged = emails.join(flagged.select("binary_user_id"), "binary_user_id", "left_semi").withColumnRenamed("binary_user_id", "flagged")
    counts = by_flagged.groupBy("email").agg(F.count(F.lit(1)).alias("users"))
    others = emails.where("binary_user_id IS NOT NULL").join(flagged.select("binary_user_id"), "binary_user_id", "left_anti")
    shared = others.join(counts, "email")
    emails_each = shared.groupBy("binary_user_id").agg(F.count(F.lit(1)).alias("emails"), F.max("users").alias("evidence"))
    several = shared.join(emails_each.where("emails > 1").select("binary_user_id"), "binary_user_id", "left_semi")
    united = several.join(by_flagged, "email").groupBy("binary_user_id").agg(F.count_distinct("flagged").alias("evidence"))
    return emails_each.where("emails = 1").select("binary_user_id", "evidence").unionByName(united)


def watchlist_candidates(
    flagged: DataFrame, accounts: DataFrame, cashier: DataFrame, bo_pnl: DataFrame,
    more_cards_than: int = 5, turnover_factor: int = 5, days_before: int = 5,
) -> DataFrame:
    """One row per unflagged user and pattern, with a number that says how strong it is."""
    known = flagged.where("binary_user_id IS NOT NULL")
    patterns = {
        "many_cards": many_cards(cashier, accounts, more_cards_than),
        "sudden_big_trades": sudden_big_trades(bo_pnl, turnover_factor, days_before),
        "shared_email": shared_emails(accounts, known),
    }
    found = None
    for name, users in patterns.items():
        rows = users.where("binary_user_id IS NOT NULL").select("binary_user_id", F.lit(name).alias("pattern"), F.col("evidence").cast("long"))
        found = rows if found is None else found.unionByName(rows)
    return found.join(known.select("binary_user_id"), "binary_user_id", "left_anti").select("binary_user_id", "pattern", "evidence")


def review_list(candidates: DataFrame, name: str = LIST_NAME) -> DataFrame:
    """The candidates in the form of a watch list: one cell with the user id per user."""
    users = candidates.select("binary_user_id").distinct()
    return users.select(F.lit(name).alias("list_name"), F.col("binary_user_id").cast("string").alias("loginid"))
