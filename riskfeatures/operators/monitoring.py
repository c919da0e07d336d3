"""Company-wide daily monitoring: metrics, unusual days, top movers, recurring winners, cash cycling.

Per-day tables are tiny (one row per day, metric or asset-day), so windows over them are
cheap; the work is in the aggregations that build them, which combine map-side.  Ranked
reports ("top ten per day") are taken in two steps, first inside hash buckets of users
and then per day, so a day with millions of active users never sorts them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.functions.numeric import money
from riskfeatures.functions.timeutil import utc_date

CLIENT_DEPOSIT = "Client Deposit"
CLIENT_WITHDRAWAL = "Client Withdrawal"


def unique_payments(payments: DataFrame, wanted: Column) -> DataFrame:
    """The wanted payments, one row per id.

    Rows sharing an id are copies, so the filter comes first: it reaches the scan, and only
    wanted payments are shuffled.
    """
    return payments.where(wanted).dropDuplicates(["payment_id"])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows per group by ``order`` (which must end in a unique tie-break), as ``rank``.

    Spark keeps only the first ``k`` rows of a group in each task before it shuffles them, so a huge group is
    never moved or ranked whole.  A finer window before this one would keep ``k`` rows per finer group instead.
    """
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", place).where(F.col("rank") <= k)


# ---------------------------------------------------------------- company metrics


def company_daily_metrics(trades: DataFrame, bo_pnl: DataFrame, mt5_deals: DataFrame, payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Company-wide numbers per calendar day, from the earliest to the latest day in the inputs; empty days 0."""
    traders = trades.groupBy(F.col("trade_date").alias("date")).agg(
        F.count_distinct("binary_user_id").alias("active_traders")
    )
    bo = bo_pnl.groupBy(F.col("sell_txn_date").alias("date")).agg(
        F.sum("sum_buy_price_usd").alias("bo_turnover_usd"),
        (-F.sum("sum_buy_price_usd_minus_sell_price_usd")).alias("bo_client_pnl_usd"),
        F.sum("client_win_count").alias("_wins"),
        F.sum("total_contracts").alias("_contracts"),
    )
    mt5 = mt5_deals.groupBy(F.col("deal_date").alias("date")).agg(F.sum("count_deals").alias("mt5_deals"))
    cash_rows = unique_payments(payments, F.col("category").isin(CLIENT_DEPOSIT, CLIENT_WITHDRAWAL)).select(
        utc_date(F.col("transaction_time")).alias("date"), "binary_user_id", "category", "amount_usd"
    )
    dep = F.col("category") == CLIENT_DEPOSIT
    wd = F.col("category") == CLIENT_WITHDRAWAL
    cash = cash_rows.groupBy("date").agg(
        F.count_if(dep).alias("deposit_count"),
        F.sum(F.when(dep, F.col("amount_usd"))).alias("deposit_usd"),
        F.count_if(wd).alias("withdrawal_count"),
        (-F.sum(F.when(wd, F.col("amount_usd")))).alias("withdrawal_usd"),
    )
    first_dep = (
        cash_rows.where(dep & F.col("binary_user_id").isNotNull())
        .groupBy("binary_user_id").agg(F.min("date").alias("date"))
        .groupBy("date").agg(F.count(F.lit(1)).alias("new_depositors"))
    )
    p2p = transfers.groupBy(utc_date(F.col("transaction_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("p2p_count"), F.sum("amount_usd").alias("p2p_usd")
    )
    # The calendar spans every day found in the five tables, whatever the row holds; of payments only the
    # first and last time are looked up for it.
    span = payments.agg(F.min("transaction_time").alias("a"), F.max("transaction_time").alias("b"))
    payment_days = span.select(F.explode(F.array("a", "b")).alias("ts")).select(utc_date(F.col("ts")).alias("date"))
    parts = [traders, bo, mt5, cash, first_dep, p2p]
    merged = payment_days
    for p in parts:
        merged = merged.unionByName(p, allowMissingColumns=True)
    measure_cols = [c for p in parts for c in p.columns if c != "date"]
    active = merged.groupBy("date").agg(*[F.max(c).alias(c) for c in measure_cols]).where(F.col("date").isNotNull())
    # One row per active day is left; each fills the idle days up to the next one with empty rows.
    following = F.lead("date").over(Window.partitionBy(F.lit(0)).orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("date"))
    g = active.withColumn("until", until).select("*", F.explode(F.sequence("date", "until")).alias("day")).select(
        F.col("day").alias("date"), *[F.when(F.col("day") == F.col("date"), F.col(c)).alias(c) for c in measure_cols]
    )

    def zero(c: str, money_col: bool) -> Column:
        v = F.coalesce(F.col(c), F.lit(0))
        return money(v).alias(c) if money_col else v.cast("long").alias(c)

    return g.select(
        "date",
        zero("active_traders", False),
        zero("bo_turnover_usd", True),
        zero("bo_client_pnl_usd", True),
        F.when(F.coalesce(F.col("_contracts"), F.lit(0)) != 0, F.col("_wins").cast("double") / F.col("_contracts").cast("double")).alias("bo_win_rate"),
        zero("mt5_deals", False),
        zero("deposit_count", False),
        zero("deposit_usd", True),
        zero("withdrawal_count", False),
        zero("withdrawal_usd", True),
        zero("new_depositors", False),
        zero("p2p_count", False),
        zero("p2p_usd", True),
    )


def unpivot_metrics(daily: DataFrame, metrics: list[str]) -> DataFrame:
    return daily.select(
        "date",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
    ).select("date", "m.metric", "m.value")


def metric_anomaly_days(daily: DataFrame, start: str = "2022-01-01", lookback: int = 30, threshold: float = 3.0) -> DataFrame:
    """Days whose metric lies more than ``threshold`` population std-devs from its previous ``lookback`` days."""
    long = unpivot_metrics(daily, [c for c in daily.columns if c != "date"]).where(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.unix_date("date")).rangeBetween(-lookback, -1)
    scored = long.select(
        "date", "metric", "value",
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_pop("value").over(w).alias("baseline_std"),
    )
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std")
    return scored.where((F.col("date") >= F.to_date(F.lit(start))) & (F.col("baseline_std") > 0)).select(
        "date", "metric", "value", "baseline_mean", "baseline_std", z.alias("z")
    ).where(F.abs(F.col("z")) > threshold)


# ---------------------------------------------------------------- deposits


def client_deposit_days(payments: DataFrame) -> DataFrame:
    return (
        unique_payments(payments, (F.col("category") == CLIENT_DEPOSIT) & F.col("binary_user_id").isNotNull() & F.col("amount_usd").isNotNull())
        .groupBy(utc_date(F.col("transaction_time")).alias("date"), "binary_user_id")
        .agg(F.sum("amount_usd").alias("deposit_usd"))
    )


def outsized_deposits(payments: DataFrame, factor: float = 3.0, lookback: int = 30, start: str = "2021-11-01") -> DataFrame:
    """User-days depositing more than ``factor`` times the median top daily deposit of the previous days."""
    user_days = client_deposit_days(payments)
    tops = user_days.groupBy("date").agg(F.max("deposit_usd").alias("top"))
    # Each day's top deposit feeds the baselines of the next ``lookback`` days.
    feeds = tops.select(
        F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", lookback))).alias("date"),
        F.col("top").cast("double").alias("top"),
    )
    baseline = feeds.groupBy("date").agg(F.median("top").alias("baseline"))
    b = baseline.where(F.col("baseline") > 0)
    j = user_days.where(F.col("date") >= F.to_date(F.lit(start))).join(b, "date", "inner")
    return j.where(F.col("deposit_usd").cast("double") > F.lit(factor) * F.col("baseline")).select(
        "date", "binary_user_id", money(F.col("deposit_usd")).alias("deposit_usd"), "baseline",
        (F.col("deposit_usd").cast("double") / F.col("baseline")).alias("ratio"),
    )


def outsized_deposit_outcomes(
    outsized: DataFrame, payments: DataFrame, bo_pnl: DataFrame, mt5_deals: DataFrame, mt5_accounts: DataFrame, days_after: int = 7
) -> DataFrame:
    """What each outsized depositor did from that day to ``days_after`` days later, beside the company's options result.

    The few deposits are spread over the days of their windows and meet the facts on user and day, so facts of
    other users and days are dropped at the join.
    """
    window = F.explode(F.sequence("date", F.date_add("date", days_after))).alias("day")
    windows = outsized.select("date", "binary_user_id", "deposit_usd", window)
    client_pnl = -F.col("sum_buy_price_usd_minus_sell_price_usd")
    withdrawals = unique_payments(payments, F.col("category") == CLIENT_WITHDRAWAL)
    facts = [
        withdrawals.select("binary_user_id", utc_date(F.col("transaction_time")).alias("day"), (-F.col("amount_usd")).alias("withdrawn_usd")),
        bo_pnl.select("binary_user_id", F.col("sell_txn_date").alias("day"), F.col("sum_buy_price_usd").alias("bo_turnover_usd"), client_pnl.alias("bo_client_pnl_usd")),
        mt5_deals.join(mt5_accounts.select("login", "binary_user_id"), "login").select("binary_user_id", F.col("deal_date").alias("day"), F.col("count_deals").alias("mt5_deals")),
    ]
    together = facts[0].unionByName(facts[1], allowMissingColumns=True).unionByName(facts[2], allowMissingColumns=True)
    own = windows.join(together, ["binary_user_id", "day"], "left").groupBy("date", "binary_user_id", "deposit_usd").agg(
        *[money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("withdrawn_usd", "bo_turnover_usd", "bo_client_pnl_usd")],
        F.coalesce(F.sum("mt5_deals"), F.lit(0)).cast("long").alias("mt5_deals"),
    )
    per_day = bo_pnl.groupBy(F.col("sell_txn_date").alias("day")).agg(F.sum(client_pnl).alias("pnl"))
    company = per_day.select(F.explode(F.sequence(F.date_sub("day", days_after), "day")).alias("date"), "pnl").groupBy("date").agg(F.sum("pnl").alias("pnl"))
    return own.join(company, "date", "left").select(
        "date", "binary_user_id", "deposit_usd", "withdrawn_usd", "bo_turnover_usd", "bo_client_pnl_usd",
        money(F.coalesce("pnl", F.lit(0))).alias("company_client_pnl_usd"), "mt5_deals",
    )


def _processor_deposits(payments: DataFrame, window: str) -> DataFrame:
    """Client deposits with the time bucket they fall in."""
    wanted = (F.col("category") == CLIENT_DEPOSIT) & F.col("binary_user_id").isNotNull() & F.col("payment_processor").isNotNull()
    return unique_payments(payments, wanted).select(
        "payment_processor", F.window("transaction_time", window).start.alias("bucket_start"), "binary_user_id", "amount_usd"
    )


def group_deposits(payments: DataFrame, window: str = "10 minutes", min_users: int = 5) -> DataFrame:
    """Processor time buckets in which at least ``min_users`` distinct users deposit."""
    g = _processor_deposits(payments, window).groupBy("payment_processor", "bucket_start").agg(
        F.count_distinct("binary_user_id").alias("users"),
        F.count(F.lit(1)).alias("deposits"),
        money(F.sum("amount_usd")).alias("deposit_usd"),
    )
    return g.where(F.col("users") >= min_users)


def group_depositors(payments: DataFrame, window: str = "10 minutes", min_users: int = 5) -> DataFrame:
    """Each user who deposits in such a bucket, with the bucket's UTC date."""
    groups = group_deposits(payments, window, min_users).select("payment_processor", "bucket_start")
    return _processor_deposits(payments, window).join(groups, ["payment_processor", "bucket_start"], "left_semi").select(
        utc_date(F.col("bucket_start")).alias("date"), "binary_user_id"
    ).distinct()


def top_cash_movers(payments: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` largest depositors and withdrawers with their share of the day's side total."""
    rows = unique_payments(
        payments, F.col("category").isin(CLIENT_DEPOSIT, CLIENT_WITHDRAWAL) & F.col("binary_user_id").isNotNull() & F.col("amount_usd").isNotNull()
    )
    per_user = rows.groupBy(utc_date(F.col("transaction_time")).alias("date"), "binary_user_id").agg(
        F.sum(F.when(F.col("category") == CLIENT_DEPOSIT, F.col("amount_usd"))).alias("dep"),
        (-F.sum(F.when(F.col("category") == CLIENT_WITHDRAWAL, F.col("amount_usd")))).alias("wd"),
    )
    sides = per_user.select(
        "date", "binary_user_id",
        F.explode(F.array(
            F.struct(F.lit("depositor").alias("side"), F.col("dep").alias("amount_usd")),
            F.struct(F.lit("withdrawer").alias("side"), F.col("wd").alias("amount_usd")),
        )).alias("s"),
    ).select("date", "binary_user_id", "s.side", "s.amount_usd").where(F.col("amount_usd").isNotNull())
    totals = sides.groupBy("date", "side").agg(F.sum("amount_usd").alias("_total"))
    top = top_k_per_group(sides, ["date", "side"], [F.desc("amount_usd"), F.asc("binary_user_id")], k)
    return top.join(totals, ["date", "side"]).select(
        "date", "side", F.col("rank").cast("int").alias("rank"), "binary_user_id", money(F.col("amount_usd")).alias("amount_usd"),
        (F.col("amount_usd").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


# ---------------------------------------------------------------- winners and losers


def top_winners_losers(bo_results: DataFrame, mt5_days: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` users with the highest and the lowest combined client PnL.

    The inputs are options results, summed per user-day or not, and second-platform totals per
    user-day, which are rounded and so must be complete.  Rows are ranked without the columns that
    follow from others, since a task sorts all its user-days.
    """
    results = bo_results.select("date", "binary_user_id", F.col("bo_pnl_usd").alias("pnl")).unionByName(
        mt5_days.select("date", "binary_user_id", F.col("mt5_pnl_usd").alias("pnl"))
    )
    users = results.where("binary_user_id IS NOT NULL AND pnl IS NOT NULL").groupBy("date", "binary_user_id").agg(money(F.sum("pnl")).alias("pnl_usd"))
    sides = F.explode(F.array(
        F.struct(F.lit(True).alias("won"), F.col("pnl_usd").alias("height")),
        F.struct(F.lit(False).alias("won"), (-F.col("pnl_usd")).alias("height")),
    ))
    ranked = top_k_per_group(
        users.select("date", "binary_user_id", sides.alias("s")).select("date", "binary_user_id", "s.*"),
        ["date", "won"], [F.desc("height"), F.asc("binary_user_id")], k,
    )
    return ranked.select(
        "date", F.when(F.col("won"), "winner").otherwise("loser").alias("side"), F.col("rank").cast("int").alias("rank"),
        "binary_user_id", money(F.when(F.col("won"), F.col("height")).otherwise(-F.col("height"))).alias("pnl_usd"),
    )


def winner_recurrence(top: DataFrame) -> DataFrame:
    """How often each user holds a daily top rank per side: a one-off or a pattern."""
    return top.groupBy("binary_user_id", "side").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        money(F.sum("pnl_usd")).alias("total_pnl_usd"),
        F.min("rank").cast("int").alias("best_rank"),
    )


# ---------------------------------------------------------------- instruments


def instrument_anomaly_days(bo_pnl: DataFrame, start: str = "2022-01-01", lookback: int = 30, threshold: float = 3.0) -> DataFrame:
    """Options asset-days whose turnover, contracts, client PnL or traders are unusual for the asset.

    The baseline holds the previous ``lookback`` calendar days, idle days counting as 0, so
    mean = sum / lookback and variance = sum of squares / lookback - mean^2 over the days
    that have rows.
    """
    daily = bo_pnl.where(F.col("display_name").isNotNull()).groupBy(
        F.col("display_name").alias("asset"), F.col("sell_txn_date").alias("date")
    ).agg(
        F.sum(F.coalesce("sum_buy_price_usd", F.lit(0))).alias("turnover"),
        F.sum(F.coalesce("total_contracts", F.lit(0))).alias("contracts"),
        (-F.sum(F.coalesce("sum_buy_price_usd_minus_sell_price_usd", F.lit(0)))).alias("client_pnl"),
        F.count_distinct("binary_user_id").alias("traders"),
    )
    metrics = ["turnover", "contracts", "client_pnl", "traders"]
    long = daily.select(
        "asset", "date",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), (F.col(m) * 10_000).cast("decimal(24,0)").alias("units")) for m in metrics])).alias("m"),
    ).select("asset", "date", "m.metric", "m.units")
    w = Window.partitionBy("asset", "metric").orderBy(F.unix_date("date")).rangeBetween(-lookback, -1)
    # Whole ten-thousandths, so a constant baseline has a deviation of exactly zero.
    s1 = F.coalesce(F.sum("units").over(w), F.lit(0)).cast("decimal(19,0)")
    s2 = F.coalesce(F.sum(F.col("units") * F.col("units")).over(w), F.lit(0)).cast("decimal(38,0)")
    scored = long.select("asset", "date", "metric", (F.col("units").cast("double") / 10_000).alias("value"), s1.alias("s1"), s2.alias("s2")).select(
        "asset", "date", "metric", "value",
        (F.col("s1").cast("double") / (10_000.0 * lookback)).alias("baseline_mean"),
        (F.sqrt((F.col("s2") * lookback - F.col("s1") * F.col("s1")).cast("double")) / (10_000.0 * lookback)).alias("baseline_std"),
    )
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std")
    return scored.where((F.col("date") >= F.to_date(F.lit(start))) & (F.col("baseline_std") > 0)).select(
        "asset", "date", "metric", "value", "baseline_mean", "baseline_std", z.alias("z")
    ).where(F.abs(F.col("z")) > threshold)


# ---------------------------------------------------------------- action sequences


def action_sequence_features(narrow: DataFrame) -> DataFrame:
    """Transitions between the action mixes of a user's consecutive active days, with mean gap."""
    days = narrow.where(F.col("binary_user_id").isNotNull()).groupBy("binary_user_id", "date").agg(
        F.array_join(F.array_sort(F.collect_set("action")), "+").alias("state")
    )
    w = Window.partitionBy("binary_user_id").orderBy("date")
    steps = days.select(
        "binary_user_id",
        F.lag("state").over(w).alias("from_state"),
        F.col("state").alias("to_state"),
        F.datediff("date", F.lag("date").over(w)).alias("gap"),
    ).where(F.col("from_state").isNotNull())
    return steps.groupBy("binary_user_id", "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("transitions"), F.avg("gap").cast("double").alias("mean_gap_days")
    )


# ---------------------------------------------------------------- forecasts


def metric_forecast(daily: DataFrame, lookback: int = 28, horizon: int = 7, metrics: list[str] | None = None) -> DataFrame:
    """One-step-ahead linear-trend forecast per company metric, plus ``horizon`` days past the end.

    For each day the trend is fitted by least squares (``regr_slope`` and
    ``regr_intercept``) over the previous ``lookback`` days and evaluated on the day, so
    each forecast uses only earlier data and can be compared with what happened.  Rows past
    the last day carry the last fitted trend forward with ``actual`` NULL.
    """
    metrics = metrics or [c for c in daily.columns if c != "date"]
    long = unpivot_metrics(daily, metrics).withColumn("x", F.unix_date("date").cast("double"))
    w = Window.partitionBy("metric").orderBy(F.unix_date("date")).rangeBetween(-lookback, -1)
    fitted = long.select(
        "date", "metric", F.col("value").alias("actual"), "x",
        F.regr_slope("value", "x").over(w).alias("slope"),
        F.regr_intercept("value", "x").over(w).alias("intercept"),
        F.regr_count("value", "x").over(w).alias("points"),
    )
    history = fitted.select(
        "date", "metric", "actual", (F.col("intercept") + F.col("slope") * F.col("x")).alias("forecast"), "points"
    )
    wall = Window.partitionBy("metric").orderBy(F.unix_date("date")).rangeBetween(-(lookback - 1), 0)
    last_fit = long.select(
        "metric", "date",
        F.regr_slope("value", "x").over(wall).alias("slope"),
        F.regr_intercept("value", "x").over(wall).alias("intercept"),
        F.regr_count("value", "x").over(wall).alias("points"),
    ).groupBy("metric").agg(F.max_by(F.struct("date", "slope", "intercept", "points"), "date").alias("f"))
    future = last_fit.select(
        "metric", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "f"
    ).select(
        F.date_add("f.date", F.col("h")).alias("date"), "metric", F.lit(None).cast("double").alias("actual"),
        (F.col("f.intercept") + F.col("f.slope") * F.unix_date(F.date_add("f.date", F.col("h"))).cast("double")).alias("forecast"),
        F.col("f.points").alias("points"),
    )
    out = history.unionByName(future)
    return out.select(
        "date", "metric", "actual", "forecast", F.abs(F.col("actual") - F.col("forecast")).alias("abs_error"),
        F.col("points").cast("long").alias("points"),
    )


# ---------------------------------------------------------------- cash cycling


def cash_cycling(
    payments: DataFrame,
    bo_pnl: DataFrame,
    mt5_deals: DataFrame,
    mt5_accounts: DataFrame,
    window_days: int = 7,
    min_withdrawn_share: float = 0.8,
    max_turnover_share: float = 0.1,
) -> DataFrame:
    """User-days on which the last ``window_days`` + 1 days withdrew most of what they deposited with little trading.

    Money that comes in and goes straight out again without being traded is a classic
    laundering pattern.  Per user and day: client deposits and withdrawals (each payment
    id once), options turnover and second-platform deals; for every day with a withdrawal
    the window sums the ``window_days`` days before it and the day itself.  A row is kept
    when deposits in the window are positive, withdrawals reach ``min_withdrawn_share`` of
    them, options turnover stays below ``max_turnover_share`` of them and no
    second-platform deal was made.  Windows run over one row per user-day, so a busy
    user adds only its active days.
    """
    cash = unique_payments(
        payments, F.col("category").isin(CLIENT_DEPOSIT, CLIENT_WITHDRAWAL) & F.col("binary_user_id").isNotNull() & F.col("amount_usd").isNotNull()
    ).groupBy("binary_user_id", utc_date(F.col("transaction_time")).alias("date")).agg(
        F.sum(F.when(F.col("category") == CLIENT_DEPOSIT, F.col("amount_usd")).otherwise(F.lit(0))).alias("dep"),
        (-F.sum(F.when(F.col("category") == CLIENT_WITHDRAWAL, F.col("amount_usd")).otherwise(F.lit(0)))).alias("wd"),
    )
    bo = bo_pnl.where(F.col("binary_user_id").isNotNull()).groupBy("binary_user_id", F.col("sell_txn_date").alias("date")).agg(
        F.sum("sum_buy_price_usd").alias("turnover")
    )
    mt5 = (
        mt5_deals.groupBy("login", F.col("deal_date").alias("date")).agg(F.sum("count_deals").alias("deals"))
        .join(mt5_accounts.where(F.col("binary_user_id").isNotNull()).select("login", "binary_user_id"), "login")
        .groupBy("binary_user_id", "date").agg(F.sum("deals").alias("deals"))
    )
    days = (
        cash.unionByName(bo, allowMissingColumns=True).unionByName(mt5, allowMissingColumns=True)
        .groupBy("binary_user_id", "date")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("dep", "wd", "turnover", "deals")])
    )
    w = Window.partitionBy("binary_user_id").orderBy(F.unix_date("date")).rangeBetween(-window_days, 0)
    framed = days.select(
        "binary_user_id", "date", "wd",
        *[F.sum(c).over(w).alias(f"{c}_w") for c in ("dep", "wd", "turnover", "deals")],
    ).where(F.col("wd") > 0)
    dep = F.col("dep_w").cast("double")
    flagged = framed.where(
        (F.col("dep_w") > 0)
        & (F.col("wd_w").cast("double") >= F.lit(min_withdrawn_share) * dep)
        & (F.col("turnover_w").cast("double") < F.lit(max_turnover_share) * dep)
        & (F.col("deals_w") == 0)
    )
    return flagged.select(
        "binary_user_id", "date",
        money(F.col("dep_w")).alias("deposit_usd"),
        money(F.col("wd_w")).alias("withdrawal_usd"),
        money(F.col("turnover_w")).alias("bo_turnover_usd"),
        (F.col("wd_w").cast("double") / dep).alias("withdrawn_share"),
        (F.col("turnover_w").cast("double") / dep).alias("turnover_share"),
    )
