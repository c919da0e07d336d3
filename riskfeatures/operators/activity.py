"""Activity feature tables: narrow, daily, wide, per-user totals and daily running totals.

Each table is assembled from per-source aggregates ("sides").  Trades meet payments in one
full outer join per user-day, for which both are already dealt and sorted; totals of several sources
are merged by one union and one grouping, where the per-side NULL-user rows stay apart through
:func:`null_side`, exactly as unmatched outer-join rows would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.functions.dominant import dominant_among
from riskfeatures.functions.numeric import money, whole_number
from riskfeatures.operators import payments as pay
from riskfeatures.operators import trading
from riskfeatures.operators.common import join_null_safe, null_side

START = "2022-01-01"


def _dominant(value: str, rows: str = "_rows") -> Column:
    """Value with most rows (NULL counts as a value; ties: NULL, then smallest) among pre-counted rows."""
    return dominant_among(value, rows)


# ---------------------------------------------------------------- narrow layout


def activity_narrow(trade_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Trade rows (action 'trade') followed by payment rows; nothing is merged between them."""
    cols = ["date", "binary_user_id", "platform", "action", "action_count", "value", "action_suspiciency"]
    t = trade_rows.withColumn("action", F.lit("trade")).select(*cols)
    p = payment_rows.withColumn("action_suspiciency", F.col("action_suspiciency").cast("double")).select(*cols)
    return t.unionByName(p)


# ---------------------------------------------------------------- sides per user-day


def trade_side(trades: DataFrame, win_rate: DataFrame, start: str = START) -> DataFrame:
    """Per user-day: trade count, whole-number PnL, highest asset risk and dominant asset type."""
    rates = win_rate.select("asset", "date", "risk_factor")
    rows = trades.where(F.col("trade_date") >= F.to_date(F.lit(start))).select(
        F.col("trade_date").alias("date"), "binary_user_id", "asset", "asset_type",
        F.coalesce("number_of_trades", F.lit(0)).alias("n"),
        whole_number(F.coalesce("closed_pnl_usd", F.lit(0))).alias("pnl"),
    ).join(rates, ["asset", "date"], "left")
    per_type = rows.groupBy("date", "binary_user_id", "asset_type").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("n").alias("n"), F.sum("pnl").alias("pnl"),
        F.max(F.coalesce("risk_factor", F.lit(0.0))).alias("risk"),
    ).repartition("date", "binary_user_id")
    return per_type.groupBy("date", "binary_user_id").agg(
        F.sum("n").cast("long").alias("trade_count"),
        money(F.sum("pnl")).alias("trade_pnl"),
        F.max("risk").cast("double").alias("trade_risk"),
        _dominant("asset_type").alias("trade_major_asset_type"),
    )


def payment_side(with_risk: DataFrame, major_pp: bool = False) -> DataFrame:
    """Per user-day and action: count, value, highest rank, dominant currency (and processor).

    One map-side-combined aggregation per (key, currency[, processor]) feeds both dominant
    values; its result is hash-partitioned by (date, user) once, which serves the counts
    per currency and per processor (windows), the final grouping and the later merge
    with the trade side, so no further shuffle follows.
    """
    keys = ["date", "binary_user_id", "action"]
    detail = ["currency_code"] + (["payment_processor"] if major_pp else [])
    per_value = with_risk.groupBy(*keys, *detail).agg(
        F.sum("times").alias("_rows"),
        F.sum(F.coalesce("amount_usd", F.lit(0)) * F.col("times")).alias("value"),
        F.max(F.coalesce("risk_rank", F.lit(1))).alias("risk"),
    ).repartition("date", "binary_user_id")
    per_value = per_value.withColumn("_cur_rows", F.sum("_rows").over(Window.partitionBy(*keys, "currency_code")))
    aggs = [
        F.sum("_rows").cast("long").alias("count"),
        money(F.sum("value")).alias("value"),
        F.max("risk").cast("long").alias("risk"),
        _dominant("currency_code", "_cur_rows").alias("major_currency"),
    ]
    if major_pp:
        per_value = per_value.withColumn("_pp_rows", F.sum("_rows").over(Window.partitionBy(*keys, "payment_processor")))
        aggs.append(_dominant("payment_processor", "_pp_rows").alias("major_pp"))
    return per_value.groupBy(*keys).agg(*aggs)


def user_days(trades: DataFrame, payments: DataFrame) -> DataFrame:
    """Trades ``t``, deposits ``d`` and withdrawals ``w`` of each user-day side by side, NULL where there are none."""
    keys = ["date", "binary_user_id"]
    t = trades.select(*keys, F.struct(*[c for c in trades.columns if c not in keys]).alias("t"))
    measures = F.struct(*[c for c in payments.columns if c not in (*keys, "action")])

    def of(action: str) -> Column:
        return F.max(F.when(F.col("action") == action, measures)).alias(action[0])

    side = null_side(F.col("binary_user_id"), F.col("action")).alias("_ns")
    p = payments.groupBy(*keys, side).agg(of("deposit"), of("withdrawal")).drop("_ns")
    return t.join(p, keys, "full")


def _split_payments(days: DataFrame) -> DataFrame:
    """Two rows, one per action, for a user-day with deposits and withdrawals but no trades.

    So it is when withdrawals are outer-joined to the trade side only.
    """
    both = F.col("t").isNull() & F.col("d").isNotNull() & F.col("w").isNotNull()

    def pair(*kept: str) -> Column:
        return F.struct(*[(F.col(c) if c in kept else F.lit(None).cast(days.schema[c].dataType)).alias(c) for c in ("d", "w")])

    pairs = F.when(both, F.array(pair("d"), pair("w"))).otherwise(F.array(pair("d", "w")))
    return days.select("date", "binary_user_id", "t", F.explode(pairs).alias("_p")).select("date", "binary_user_id", "t", "_p.d", "_p.w")


def _payment_columns(prefix: str, alias: str, wide: bool, negate: bool) -> list[Column]:
    value = -F.col(f"{alias}.value") if negate else F.col(f"{alias}.value")
    cols = [
        F.col(f"{alias}.count").alias(f"{prefix}_count"),
        money(value).alias(f"{prefix}_value"),
        F.col(f"{alias}.risk").alias(f"{prefix}_risk"),
        F.col(f"{alias}.major_currency").alias(f"{prefix}_major_currency"),
    ]
    if wide:
        cols += [F.col(f"{alias}.major_pp").alias(f"{prefix}_major_pp"),
                 F.col(f"{alias}.card_issuer_risk").cast("double").alias(f"{prefix}_card_issuer_risk")]
    return cols


def _trade_columns() -> list[Column]:
    return [F.col("t.trade_count").alias("trade_count"), F.col("t.trade_pnl").alias("trade_pnl"),
            F.col("t.trade_risk").alias("trade_risk"), F.col("t.trade_major_asset_type").alias("trade_major_asset_type")]


def activity_daily(trades_side: DataFrame, payments_side: DataFrame, merge_rows: bool = False, ordered: bool = True) -> DataFrame:
    """Daily layout: deposit, withdrawal and trade measures per user-day (withdrawals made positive)."""
    return daily_layout(user_days(trades_side, payments_side), merge_rows, ordered)


def daily_layout(days: DataFrame, merge_rows: bool = False, ordered: bool = True) -> DataFrame:
    """Columns of the daily table from :func:`user_days`."""
    dep = _payment_columns("deposit", "d", False, False)
    wd = _payment_columns("withdrawal", "w", False, True)
    out = (days if merge_rows else _split_payments(days)).select(
        "date", "binary_user_id",
        dep[0], wd[0], dep[1], wd[1], dep[2], wd[2], dep[3], wd[3],
        *_trade_columns(),
    )
    return out.orderBy(F.asc_nulls_first("binary_user_id"), "date") if ordered else out


def activity_wide(trades_side: DataFrame, payments_side: DataFrame, merge_rows: bool = False, ordered: bool = True) -> DataFrame:
    """Wide layout: daily measures plus dominant processor and card-issuer risk per side."""
    return wide_layout(user_days(trades_side, payments_side), merge_rows, ordered)


def wide_layout(days: DataFrame, merge_rows: bool = False, ordered: bool = True) -> DataFrame:
    """Columns of the wide table from :func:`user_days` whose payments have a card-issuer risk."""
    out = (days if merge_rows else _split_payments(days)).select(
        "date", "binary_user_id",
        *_payment_columns("deposit", "d", True, False),
        *_payment_columns("withdrawal", "w", True, True),
        *_trade_columns(),
    )
    return out.orderBy(F.asc_nulls_first("binary_user_id"), "date") if ordered else out


def _payer_issuers(profiles: DataFrame, popularity: DataFrame) -> DataFrame:
    """Per user with a known residence: its number of card issuers and the highest risk among them."""
    per_res = pay.residence_issuer_risk(popularity)
    per_profile = profiles.where(F.col("binary_user_id").isNotNull()).select("binary_user_id", "residence").join(per_res, "residence")
    return per_profile.groupBy("binary_user_id").agg(F.max(F.struct("issuers", "card_issuer_risk")).alias("_i")).select("binary_user_id", "_i.*")


def _times_issuers(payments: str = "") -> list[Column]:
    """Measures of payments (columns, or fields of the struct named with a dot) that meet every issuer of the payer's residence."""
    return [
        (F.col(f"{payments}count") * F.col("issuers")).cast("long").alias("count"),
        money(F.col(f"{payments}value") * F.col("issuers")).alias("value"),
        *[F.col(f"{payments}{c}").alias(c) for c in ("risk", "major_currency", "major_pp")],
        F.col("card_issuer_risk").cast("double").alias("card_issuer_risk"),
    ]


def issuer_risk_as_written(payment_side_df: DataFrame, profiles: DataFrame, popularity: DataFrame) -> DataFrame:
    """Payment sides joined to every issuer of the payer's residence (the wide table's default issuer risk).

    Each payment meets the K issuers of its residence, so counts and values are K times
    larger and the issuer risk is the residence's highest; payers without a profile, a
    residence or issuers drop out.  Computed without the fan-out: per residence K and the
    highest risk are found once, and the per-user-day aggregates are scaled by K.
    """
    j = payment_side_df.join(_payer_issuers(profiles, popularity), "binary_user_id", "inner")
    return j.select("date", "binary_user_id", "action", *_times_issuers())


def issuer_risk_of_days(days: DataFrame, profiles: DataFrame, popularity: DataFrame) -> DataFrame:
    """:func:`issuer_risk_as_written` for payments that :func:`user_days` has put beside the trades."""
    j = days.join(_payer_issuers(profiles, popularity), "binary_user_id", "left")
    met = [F.when(F.col(c).isNotNull() & F.col("issuers").isNotNull(), F.struct(*_times_issuers(f"{c}."))).alias(c) for c in ("d", "w")]
    return j.select("date", "binary_user_id", "t", *met).where("t IS NOT NULL OR d IS NOT NULL OR w IS NOT NULL")


def issuer_risk_per_user(payment_side_df: DataFrame, rarest: DataFrame) -> DataFrame:
    """Payment sides with card-issuer risk = 1 - the user's rarest issuer popularity (0 when unknown)."""
    r = rarest.where(F.col("binary_user_id").isNotNull()).select(
        "binary_user_id", (F.lit(1.0) - F.col("card_issuer_popularity")).alias("card_issuer_risk")
    )
    j = payment_side_df.join(r, "binary_user_id", "left")
    return j.withColumn("card_issuer_risk", F.coalesce("card_issuer_risk", F.lit(0.0)))


# ---------------------------------------------------------------- per-user totals and daily summary

# Measures of each source of the per-user totals and the daily summary.
SOURCE_MEASURES = {
    "bo": ["bo_turnover_usd", "bo_winning_turnover_usd", "bo_pnl_usd", "bo_win_count", "bo_contract_count"],
    "cash": ["deposit_usd", "withdrawal_usd", "deposit_count", "withdrawal_count"],
    "mt5": ["mt5_pnl_usd", "mt5_win_count", "mt5_contract_count"],
}


def merge_sources(frames: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """One row per key over several sources, each source's measures in a struct named after it.

    A union and one grouping replace a chain of full outer joins on coalesced keys; each
    source's NULL-user rows stay apart, as unmatched outer-join rows would.
    """
    measures = {name: [c for c in df.columns if c not in keys] for name, df in frames.items()}
    parts = [df.select(*keys, F.lit(name).alias("_src"), *measures[name]) for name, df in frames.items()]
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Numbers are merged one by one, as Spark can group them by hash; structs would have to be sorted.
    grouped = u.groupBy(*keys, null_side(F.col("binary_user_id"), F.col("_src")).alias("_ns")).agg(
        *[F.max(F.col("_src") == name).alias(f"_has_{name}") for name in frames], *[F.max(c).alias(c) for cs in measures.values() for c in cs]
    )
    return grouped.select(*keys, *[F.when(F.col(f"_has_{name}"), F.struct(*cs)).alias(name) for name, cs in measures.items()])


def _zero(c: str, dtype: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype)


def activity_totals(
    bo_pnl: DataFrame, payments: DataFrame, mt5_deals: DataFrame, mt5_accounts: DataFrame, fx_rates: DataFrame,
    rarest: DataFrame, start: str = "2022-06-01",
) -> DataFrame:
    """Zero-filled options, cash and second-platform totals per active user, plus rarest-issuer popularity."""
    bo = trading.bo_trade_totals(bo_pnl, ["binary_user_id"], start)
    cash = pay.cash_totals(payments, ["binary_user_id"], start)
    mt5 = trading.mt5_trade_totals(mt5_deals, mt5_accounts, fx_rates, ["binary_user_id"], start)
    m = merge_sources({"bo": bo, "cash": cash, "mt5": mt5}, ["binary_user_id"])
    base = m.select(
        "binary_user_id",
        *[_zero(f"bo.{c}", "decimal(38,4)" if c.endswith("usd") else "long").alias(c) for c in SOURCE_MEASURES["bo"]],
        *[_zero(f"cash.{c}", "decimal(38,4)" if c.endswith("usd") else "long").alias(c) for c in SOURCE_MEASURES["cash"]],
        money(F.coalesce(-F.col("mt5.mt5_pnl_usd"), F.lit(0))).alias("mt5_pnl_usd"),
        _zero("mt5.mt5_win_count", "long").alias("mt5_win_count"),
        _zero("mt5.mt5_contract_count", "long").alias("mt5_number_of_trades"),
    )
    r = rarest.where(F.col("binary_user_id").isNotNull())
    out = base.join(r, "binary_user_id", "left")
    return out.withColumn("card_issuer_popularity", F.coalesce("card_issuer_popularity", F.lit(1.0)))


SUMMARY_MEASURES = [
    "bo_turnover_usd", "bo_winning_turnover_usd", "bo_pnl_usd", "bo_win_count", "bo_profit_percentage",
    "bo_contract_count", "deposit_usd", "withdrawal_usd", "deposit_count", "withdrawal_count",
    "mt5_pnl_usd", "mt5_win_count", "mt5_contract_count", "pnl_usd", "contract_count",
]
SUMMARY_COLUMNS = ["binary_user_id", "date"] + [c for m in SUMMARY_MEASURES for c in (m, f"cumulative_{m}")]


def _percentage(pnl: Column, turnover: Column) -> Column:
    return F.when(turnover != 0, pnl.cast("double") / turnover.cast("double") * F.lit(100.0))


def running_totals(df: DataFrame, measures: list[str], offsets: DataFrame | None = None) -> DataFrame:
    """Running sums per user over the source's own days (daily aggregates, so a busy user adds one row a day).

    ``offsets`` (``binary_user_id`` and ``cumulative_<m>``) are running totals carried in
    from days before ``df`` starts, as when a stored summary is extended.
    """
    w = Window.partitionBy("binary_user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = df.select("binary_user_id", "date", *measures, *[F.sum(m).over(w).alias(f"cumulative_{m}") for m in measures])
    if offsets is None:
        return out
    prior = offsets.select("binary_user_id", *[F.col(f"cumulative_{m}").alias(f"_prior_{m}") for m in measures])
    joined = join_null_safe(out, prior, ["binary_user_id"], "left")

    def carried(m: str) -> Column:
        # Same NULL rule as one running SUM: NULL only while every value so far is NULL.
        now, prior = F.col(f"cumulative_{m}"), F.col(f"_prior_{m}")
        return F.when(now.isNull() & prior.isNull(), F.lit(None)).otherwise(
            F.coalesce(now, F.lit(0)) + F.coalesce(prior, F.lit(0))
        )

    return joined.select("binary_user_id", "date", *measures, *[carried(m).alias(f"cumulative_{m}") for m in measures])


def daily_sources(
    bo_pnl: DataFrame, payments: DataFrame, mt5_deals: DataFrame, mt5_accounts: DataFrame, fx_rates: DataFrame,
    start: str, end: str, fx: str = "previous_day",
) -> dict[str, DataFrame]:
    """The three daily sources per (user, day) for days ``start`` to ``end`` (exclusive)."""
    keys = ["binary_user_id", "date"]
    return {
        "bo": trading.bo_trade_totals(bo_pnl, keys, start, end),
        "cash": pay.cash_totals(payments, keys, start, end),
        "mt5": trading.mt5_trade_totals(mt5_deals, mt5_accounts, fx_rates, keys, start, end, fx=fx),
    }


def user_daily_summary_from(
    sources: dict[str, DataFrame], carry_forward: bool = False, ordered: bool = False, offsets: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Daily and running measures per user-day over the options, cash and second-platform sources.

    By default running sums are those of a source's own days, so on a day a source is idle
    its running sums are NULL and the combined running totals can fall.  ``carry_forward``
    accumulates over all days instead.
    """
    keys = ["binary_user_id", "date"]
    if not offsets:
        merged = merge_sources(sources, keys)
    else:
        merged = merge_sources({k: running_totals(v, SOURCE_MEASURES[k], offsets.get(k)) for k, v in sources.items()}, keys)

    def col(src: str, m: str) -> Column:
        return F.col(f"{src}.{m}")

    def z(c: Column) -> Column:
        return F.coalesce(c, F.lit(0))

    daily = {m: col(src, m) for src, ms in SOURCE_MEASURES.items() for m in ms}
    daily["bo_profit_percentage"] = _percentage(daily["bo_pnl_usd"], daily["bo_turnover_usd"])
    daily["pnl_usd"] = money(z(daily["bo_pnl_usd"]) + z(daily["mt5_pnl_usd"]))
    daily["contract_count"] = (
        z(daily["bo_contract_count"]) + z(daily["mt5_contract_count"]) + z(daily["deposit_count"]) + z(daily["withdrawal_count"])
    ).cast("long")

    if carry_forward:
        w = Window.partitionBy("binary_user_id").orderBy("date").rangeBetween(Window.unboundedPreceding, 0)
        cum = {m: F.sum(z(daily[m])).over(w) for src, ms in SOURCE_MEASURES.items() for m in ms}
    elif not offsets:
        w = Window.partitionBy("binary_user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
        cum = {m: F.when(F.col(src).isNotNull(), F.sum(daily[m]).over(w)) for src, ms in SOURCE_MEASURES.items() for m in ms}
    else:
        cum = {m: col(src, f"cumulative_{m}") for src, ms in SOURCE_MEASURES.items() for m in ms}
    cum["bo_profit_percentage"] = _percentage(cum["bo_pnl_usd"], cum["bo_turnover_usd"])
    cum["pnl_usd"] = z(cum["bo_pnl_usd"]) + z(cum["mt5_pnl_usd"])
    cum["contract_count"] = z(cum["bo_contract_count"]) + z(cum["mt5_contract_count"]) + z(cum["deposit_count"]) + z(cum["withdrawal_count"])

    def typed(name: str, c: Column) -> Column:
        if name.endswith("_usd"):
            return money(c)
        if name.endswith("percentage"):
            return c.cast("double")
        return c.cast("long")

    cols = [F.col("binary_user_id"), F.col("date")]
    for m in SUMMARY_MEASURES:
        cols += [typed(m, daily[m]).alias(m), typed(m, cum[m]).alias(f"cumulative_{m}")]
    out = merged.select(*cols)
    return out.orderBy(F.asc_nulls_first("binary_user_id"), "date") if ordered else out


def user_daily_summary(
    bo_pnl: DataFrame, payments: DataFrame, mt5_deals: DataFrame, mt5_accounts: DataFrame, fx_rates: DataFrame,
    start: str = START, end: str = "2022-07-01", carry_forward: bool = False,
) -> DataFrame:
    srcs = daily_sources(bo_pnl, payments, mt5_deals, mt5_accounts, fx_rates, start, end)
    return user_daily_summary_from(srcs, carry_forward=carry_forward)


def moving_average_metrics(summary: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """7- and 30-day moving averages per user-day; absent days count as 0 (sum over the range / n)."""
    measures = ["deposit_usd", "withdrawal_usd", "bo_turnover_usd", "pnl_usd"]
    base = summary.where(F.col("binary_user_id").isNotNull())
    cols = [F.col("binary_user_id"), F.col("date")]
    for m in measures:
        for n in windows:
            w = Window.partitionBy("binary_user_id").orderBy(F.unix_date("date")).rangeBetween(-(n - 1), 0)
            cols.append((F.sum(F.coalesce(F.col(m), F.lit(0))).over(w).cast("double") / F.lit(float(n))).alias(f"{m}_{n}d"))
    return base.select(*cols)


# ---------------------------------------------------------------- per-user risk profile


def user_risk_profile(trades: DataFrame, win_rate: DataFrame, payments_with_risk: DataFrame, start: str = START) -> DataFrame:
    """Per user: highest trade risk and main asset per platform; main currency, processor and risk per payment action."""
    rates = win_rate.select("asset", "date", "risk_factor")
    t = trades.where((F.col("trade_date") >= F.to_date(F.lit(start))) & F.col("binary_user_id").isNotNull()).select(
        F.col("trade_date").alias("date"), "binary_user_id", "platform", "asset"
    ).join(rates, ["asset", "date"], "left")
    per_asset = t.groupBy("binary_user_id", "platform", "asset").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.coalesce("risk_factor", F.lit(0.0))).alias("risk")
    )
    per_platform = per_asset.groupBy("binary_user_id", "platform").agg(
        F.max("risk").alias("risk"), _dominant("asset").alias("major_asset")
    )
    p = payments_with_risk.where(F.col("binary_user_id").isNotNull())
    keys = ["binary_user_id", "action"]
    cur = p.groupBy(*keys, "currency_code").agg(F.sum("times").alias("_rows"), F.max(F.coalesce("risk_rank", F.lit(1))).alias("risk"))
    cur_side = cur.groupBy(*keys).agg(_dominant("currency_code").alias("major_currency"), F.max("risk").alias("risk"))
    pp = p.groupBy(*keys, "payment_processor").agg(F.sum("times").alias("_rows")).groupBy(*keys).agg(
        _dominant("payment_processor").alias("major_pp")
    )
    pay_side = cur_side.join(pp, keys, "left")
    parts = per_platform.select(
        "binary_user_id",
        F.struct(F.col("platform").alias("k"), "risk", F.col("major_asset").alias("a"), F.lit(None).cast("string").alias("pp")).alias("s"),
    ).unionByName(
        pay_side.select(
            "binary_user_id",
            F.struct(F.col("action").alias("k"), F.col("risk").cast("double").alias("risk"), F.col("major_currency").alias("a"), F.col("major_pp").alias("pp")).alias("s"),
        )
    )

    def pick(kind: str) -> Column:
        return F.max(F.when(F.col("s.k") == kind, F.col("s")))

    g = parts.groupBy("binary_user_id").agg(
        pick("bo").alias("bo"), pick("mt5").alias("mt5"), pick("deposit").alias("dep"), pick("withdrawal").alias("wd")
    )
    return g.select(
        "binary_user_id",
        F.col("bo.risk").alias("bo_trade_risk"), F.col("bo.a").alias("bo_trade_major_asset"),
        F.col("mt5.risk").alias("mt5_trade_risk"), F.col("mt5.a").alias("mt5_trade_major_asset"),
        F.col("dep.a").alias("major_deposit_currency"), F.col("dep.pp").alias("major_deposit_pp"),
        F.col("dep.risk").cast("long").alias("deposit_risk"),
        F.col("wd.a").alias("major_withdrawal_currency"), F.col("wd.pp").alias("major_withdrawal_pp"),
        F.col("wd.risk").cast("long").alias("withdrawal_risk"),
    )
