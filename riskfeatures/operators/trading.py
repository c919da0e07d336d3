"""Options and second-platform trading: asset win rates, trade activity and PnL totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.functions.numeric import money, ratio_rounded, whole_number
from riskfeatures.operators.common import never_broadcast

START = "2022-01-01"
CLOSING_ENTRIES = ("out", "out_by")


def asset_day_contracts(bo_pnl: DataFrame, start: str = START) -> DataFrame:
    """Wins and contracts per options asset (display name) and sell day, for months from ``start``."""
    return (
        bo_pnl.where((F.col("year_month") >= F.to_date(F.lit(start))) & F.col("display_name").isNotNull())
        .groupBy(F.col("display_name").alias("asset"), F.col("sell_txn_date").alias("date"))
        .agg(
            F.sum(F.coalesce("client_win_count", F.lit(0))).cast("long").alias("wins"),
            F.sum(F.coalesce("total_contracts", F.lit(0))).cast("long").alias("contracts"),
        )
    )


def asset_win_rate(bo_pnl: DataFrame, start: str = START, preceding: int = 30, frame: str = "rows") -> DataFrame:
    """Client win rate per asset-day over a moving frame: the trade risk factor.

    ``frame='rows'`` takes the asset's last ``preceding + 1`` active days; ``'days'`` the
    calendar days ``d - preceding`` .. ``d``.  The window runs over asset-day aggregates,
    so a popular asset adds one row per day, never its raw contracts.
    """
    daily = asset_day_contracts(bo_pnl, start)
    if frame == "rows":
        w = Window.partitionBy("asset").orderBy("date").rowsBetween(-preceding, 0)
    elif frame == "days":
        w = Window.partitionBy("asset").orderBy(F.unix_date("date")).rangeBetween(-preceding, 0)
    else:
        raise ValueError(frame)
    framed = daily.select(
        "asset", "date", "wins", "contracts",
        F.sum("wins").over(w).alias("_w"), F.sum("contracts").over(w).alias("_c"),
    )
    return framed.select(
        "asset", "date", "wins", "contracts", ratio_rounded(F.col("_w"), F.col("_c"), 2).alias("risk_factor")
    )


def trade_activity(trades: DataFrame, win_rate: DataFrame, start: str = START, by_platform: bool = True) -> DataFrame:
    """Trade count, whole-number PnL and highest asset risk per day, user (and platform).

    Each trade row's PnL is made whole before summing.  The asset-day risk table is
    bounded by assets x days, so Spark broadcasts it when small and the trade rows
    are never shuffled for the lookup.
    """
    rates = win_rate.select("asset", "date", "risk_factor")
    keys = ["date", "binary_user_id"] + (["platform"] if by_platform else [])
    rows = trades.where(F.col("trade_date") >= F.to_date(F.lit(start))).select(
        F.col("trade_date").alias("date"),
        "binary_user_id",
        "platform",
        "asset",
        F.coalesce("number_of_trades", F.lit(0)).alias("n"),
        whole_number(F.coalesce("closed_pnl_usd", F.lit(0))).alias("pnl"),
    )
    joined = rows.join(rates, ["asset", "date"], "left")
    return joined.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("action_count"),
        money(F.sum("pnl")).alias("value"),
        F.max(F.coalesce("risk_factor", F.lit(0.0))).cast("double").alias("action_suspiciency"),
    )


def bo_results(bo_pnl: DataFrame, start: str, end: str) -> DataFrame:
    """Client PnL of every options row sold from ``start`` to ``end`` (exclusive), not summed yet."""
    day = F.col("sell_txn_date")
    return bo_pnl.where((day >= F.to_date(F.lit(start))) & (day < F.to_date(F.lit(end)))).select(
        day.alias("date"), "binary_user_id", (-F.col("sum_buy_price_usd_minus_sell_price_usd")).alias("bo_pnl_usd")
    )


def bo_trade_totals(bo_pnl: DataFrame, by: list[str], start: str, end: str | None = None) -> DataFrame:
    """Options turnover, winning turnover, PnL (client view), wins and contracts per ``by``."""
    cond = F.col("sell_txn_date") >= F.to_date(F.lit(start))
    if end:
        cond &= F.col("sell_txn_date") < F.to_date(F.lit(end))
    src = bo_pnl.where(cond).withColumnRenamed("sell_txn_date", "date")
    return src.groupBy(*by).agg(
        money(F.sum("sum_buy_price_usd")).alias("bo_turnover_usd"),
        money(F.sum("winning_turnover_usd")).alias("bo_winning_turnover_usd"),
        money(-F.sum("sum_buy_price_usd_minus_sell_price_usd")).alias("bo_pnl_usd"),
        F.sum("client_win_count").cast("long").alias("bo_win_count"),
        F.sum("total_contracts").cast("long").alias("bo_contract_count"),
    )


def usd_rates(fx_rates: DataFrame) -> DataFrame:
    return fx_rates.where(F.col("target_currency") == "USD").select(
        F.col("source_currency").alias("currency"), "rate_date", "rate"
    )


def usd_rates_asof(fx_rates: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Daily USD rate per currency, carried forward from the latest rate day (largest rate on a tie).

    One row per currency and day up to ``last_day``; bounded by currencies x days.
    """
    per_day = usd_rates(fx_rates).groupBy("currency", "rate_date").agg(F.max("rate").alias("rate"))
    nxt = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    last = F.to_date(F.lit(last_day))
    spans = per_day.select(
        "currency", "rate",
        "rate_date",
        F.least(F.coalesce(F.date_sub(nxt, 1), last), last).alias("until"),
    ).where(F.col("until") >= F.greatest(F.col("rate_date"), F.to_date(F.lit(first_day))))
    return spans.select(
        "currency",
        F.explode(F.sequence(F.greatest(F.col("rate_date"), F.to_date(F.lit(first_day))), F.col("until"))).alias("day"),
        "rate",
    )


def mt5_trade_totals(
    mt5_deals: DataFrame,
    mt5_accounts: DataFrame,
    fx_rates: DataFrame,
    by: list[str],
    start: str,
    end: str | None = None,
    fx: str = "previous_day",
) -> DataFrame:
    """Second-platform closed PnL in USD, winning deals and deals per ``by`` (user, date or login).

    Deals are first combined per login and day (the busiest login holds many bundles a
    day), then joined to their account for the user and currency, then to the USD rate.
    ``fx='previous_day'`` uses only a rate dated exactly the day before, every such rate
    counting once; ``'asof'`` the latest rate on or before that day.  A closing bundle
    without a usable value or rate adds nothing, other bundles add 0, so the PnL is NULL
    only when every bundle closes and none adds.
    """
    cond = F.col("deal_date") >= F.to_date(F.lit(start))
    if end:
        cond &= F.col("deal_date") < F.to_date(F.lit(end))
    closing = F.col("entry").isin(*CLOSING_ENTRIES)
    per_login_day = (
        mt5_deals.where(cond)
        .groupBy("login", "deal_date")
        .agg(
            # decimal(19,4) keeps (closed x rate) at decimal(38,12): exact, no rounding before the 4-place round.
            F.sum(F.when(closing, F.col("sum_profit") + F.col("sum_storage"))).cast("decimal(19,4)").alias("closed"),
            F.max(~closing).alias("has_open"),
            F.sum("count_win_deals").alias("wins"),
            F.sum("count_deals").alias("deals"),
        )
    )
    acct = mt5_accounts.select("login", "binary_user_id", "currency")
    with_user = per_login_day.join(never_broadcast(acct), "login", "inner")
    if fx == "previous_day":
        rates = usd_rates(fx_rates)
        joined = with_user.join(
            rates,
            (with_user["currency"] == rates["currency"]) & (rates["rate_date"] == F.date_sub(with_user["deal_date"], 1)),
            "left",
        ).drop(rates["currency"])
    elif fx == "asof":
        last = end or "2100-01-01"
        rates = usd_rates_asof(fx_rates, "1900-01-01", last)
        joined = with_user.join(
            rates,
            (with_user["currency"] == rates["currency"]) & (rates["day"] == F.date_sub(with_user["deal_date"], 1)),
            "left",
        ).drop(rates["currency"])
    else:
        raise ValueError(fx)
    value = F.coalesce(F.col("closed") * F.col("rate"), F.when(F.col("has_open"), F.lit(0)))
    frame = joined.withColumnRenamed("deal_date", "date")
    return frame.groupBy(*by).agg(
        money(F.round(F.sum(value), 4)).alias("mt5_pnl_usd"),
        F.sum("wins").cast("long").alias("mt5_win_count"),
        F.sum("deals").cast("long").alias("mt5_contract_count"),
    )
