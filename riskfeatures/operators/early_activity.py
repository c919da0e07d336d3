"""What users do in their first days, to catch fraud early."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeatures.functions.numeric import money
from riskfeatures.functions.timeutil import utc_date
from riskfeatures.operators.monitoring import CLIENT_DEPOSIT, CLIENT_WITHDRAWAL, unique_payments

FACTS_END = "2022-08-31"


def _total(amount: Column) -> Column:
    return money(F.coalesce(F.sum(amount), F.lit(0)))


def early_fraud_dataset(
    labels: DataFrame, profiles: DataFrame, accounts: DataFrame, trades: DataFrame, payments: DataFrame, cashier: DataFrame,
    transfers: DataFrame, days: int = 30, facts_end: str = FACTS_END,
) -> DataFrame:
    """One row per labelled user whose first ``days`` days lie within the facts: activity in those days, and the label.

    The first day is the day of joining.  Later rows say nothing about a fresh user and would give
    the label away, so they never count.  Each fact table is cut to the labelled users' windows before it is grouped.
    """
    last_join = F.date_sub(F.to_date(F.lit(facts_end)), days - 1)
    joined = profiles.select("binary_user_id", F.col("user_date.joined").alias("joined")).where(F.col("joined") <= last_join)
    users = labels.join(joined, "binary_user_id")
    windows = users.select("binary_user_id", "joined")

    def early(facts: DataFrame) -> DataFrame:
        since = F.datediff("date", "joined")
        return facts.join(windows, "binary_user_id").withColumn("since", since).where(since.between(0, days - 1)).drop("joined")

    traded = early(trades.select("binary_user_id", F.col("trade_date").alias("date"), "number_of_trades", "closed_pnl_usd"))
    per_day = traded.groupBy("binary_user_id", "date").agg(F.sum("number_of_trades").alias("n"), F.sum("closed_pnl_usd").alias("pnl"))
    trading = per_day.groupBy("binary_user_id").agg(
        F.count(F.lit(1)).alias("trade_days"), F.coalesce(F.sum("n"), F.lit(0)).alias("trade_count"), _total(F.col("pnl")).alias("trade_pnl_usd")
    )

    deposit, withdrawal = F.col("category") == CLIENT_DEPOSIT, F.col("category") == CLIENT_WITHDRAWAL
    paid = early(payments.where(deposit | withdrawal).withColumn("date", utc_date(F.col("transaction_time"))))
    cash = unique_payments(paid, F.lit(True)).groupBy("binary_user_id").agg(
        F.count_if(deposit).alias("deposit_count"), _total(F.when(deposit, F.col("amount_usd"))).alias("deposit_usd"),
        F.count_if(withdrawal).alias("withdrawal_count"), _total(F.when(withdrawal, -F.col("amount_usd"))).alias("withdrawal_usd"),
        F.min(F.when(deposit, F.col("since"))).alias("days_to_deposit"),
    )

    tried = cashier.select(F.col("PIN").alias("loginid"), F.col("transaction_date").alias("date"), "card_issuer")
    logins = accounts.join(windows, "binary_user_id", "left_semi").select("loginid", "binary_user_id")
    per_issuer = early(tried.join(logins, "loginid")).groupBy("binary_user_id", "card_issuer").agg(F.count(F.lit(1)).alias("n"))
    cards = per_issuer.groupBy("binary_user_id").agg(F.sum("n").alias("card_attempts"), F.count("card_issuer").alias("card_issuers"))

    sides = F.explode(F.array(
        F.struct(F.col("to_binary_user_id").alias("binary_user_id"), F.col("amount_usd").alias("received"), F.lit(None).cast("decimal(18,4)").alias("sent")),
        F.struct(F.col("from_binary_user_id").alias("binary_user_id"), F.lit(None).cast("decimal(18,4)").alias("received"), F.col("amount_usd").alias("sent")),
    ))
    moved = early(transfers.select(utc_date(F.col("transaction_time")).alias("date"), sides.alias("s")).select("date", "s.*"))
    flow = moved.groupBy("binary_user_id").agg(_total(F.col("received")).alias("received_usd"), _total(F.col("sent")).alias("sent_usd"))

    wide = users
    for part in (trading, cash, cards, flow):
        wide = wide.join(part, "binary_user_id", "left")

    def zero(name: str) -> Column:
        filled = F.coalesce(name, F.lit(0))
        return (money(filled) if name.endswith("_usd") else filled.cast("long")).alias(name)

    return wide.select(
        "binary_user_id", *map(zero, ("trade_days", "trade_count", "trade_pnl_usd", "deposit_count", "deposit_usd", "withdrawal_count", "withdrawal_usd")),
        "days_to_deposit", *map(zero, ("card_attempts", "card_issuers", "received_usd", "sent_usd")), "label",
    )
