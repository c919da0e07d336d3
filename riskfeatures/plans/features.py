"""Builders of the feature tables over one bundle of input tables.

Shared by the query catalog, the full feature build and the daily-summary refresh, so
every path computes a table the same way.  Each builder returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collections.abc import Callable

from riskfeatures.operators import activity, alerts, labels, monitoring, signup, trading
from riskfeatures.operators import payments as pay
from riskfeatures.sources.tables import Tables, table_path, table_version

AS_OF = "2022-08-31"
SUMMARY_END = "2022-07-01"

_SHARED: dict[tuple, DataFrame] = {}


def shared(t: Tables, name: str, inputs: tuple[str, ...], build: Callable[[], DataFrame], *params: object) -> DataFrame:
    """Build a dimension once per application, input-file versions and parameters.

    Several jobs of one session (the feature build writes seven tables) use the same
    asset win rates, processor risk, issuer popularity and flagged users; they share one
    DataFrame, and with it the size-checked broadcast behind it.  A rewritten input file
    has a new version, so it is never served stale.
    """
    versions = tuple(table_version(t.spark, table_path(t.data_dir, n)) for n in inputs)
    key = (t.spark.sparkContext.applicationId, t.data_dir, name, versions, params)
    if key not in _SHARED:
        _SHARED[key] = build()
    return _SHARED[key]


def win_rate(t: Tables, frame: str = "rows") -> DataFrame:
    return shared(t, "win_rate", ("bo_pnl",), lambda: trading.asset_win_rate(t.bo_pnl, frame=frame), frame)


def flagged(t: Tables) -> DataFrame:
    return shared(
        t, "flagged", ("watchlists", "accounts", "profiles"),
        lambda: labels.flagged_users(labels.watchlist_tokens(t.watchlists), t.accounts, t.profiles),
    )


def label_rows(t: Tables, filter_positives: bool = False) -> DataFrame:
    return labels.label_sample(flagged(t), t.profiles, filter_positives=filter_positives)


def signup_rows(t: Tables, count_flags: bool = False) -> DataFrame:
    return signup.signup_features(t.profiles, t.accounts, t.mt5_accounts, count_flags=count_flags)


def training_rows(t: Tables) -> DataFrame:
    return labels.training_dataset(signup_rows(t), label_rows(t))


def processor_risk(t: Tables, as_of: str = AS_OF, unique: bool = False) -> DataFrame:
    return shared(
        t, "processor_risk", ("cashier", "processor_risk"),
        lambda: pay.processor_day_risk(t.cashier, t.processor_risk, as_of=as_of, unique=unique), as_of, unique,
    )


def payments_with_risk(t: Tables, as_of: str = AS_OF, unique: bool = False, day_risk: DataFrame | None = None) -> DataFrame:
    return pay.with_processor_risk(pay.classify_payments(t.payments), day_risk or processor_risk(t, as_of, unique))


def payment_rows(t: Tables, as_of: str = AS_OF, unique: bool = False, day_risk: DataFrame | None = None) -> DataFrame:
    a = pay.payment_activity(payments_with_risk(t, as_of, unique, day_risk))
    return a.select(
        "date", "binary_user_id", "platform", "action_count", "value",
        F.col("action_suspiciency").cast("double").alias("action_suspiciency"), "action",
    )


def trade_rows(t: Tables, rates: DataFrame | None = None) -> DataFrame:
    return trading.trade_activity(t.trades, rates or win_rate(t))


def narrow(
    t: Tables, as_of: str = AS_OF, unique: bool = False, rates: DataFrame | None = None, day_risk: DataFrame | None = None
) -> DataFrame:
    """Narrow table; ``rates`` and ``day_risk`` are asset win rates and processor risk saved before, if any."""
    return activity.activity_narrow(trade_rows(t, rates), payment_rows(t, as_of, unique, day_risk))


def trade_days(t: Tables, rates: DataFrame | None = None) -> DataFrame:
    return activity.trade_side(t.trades, rates or win_rate(t))


def payment_days(t: Tables, as_of: str = AS_OF, major_pp: bool = False, day_risk: DataFrame | None = None) -> DataFrame:
    return activity.payment_side(payments_with_risk(t, as_of, day_risk=day_risk), major_pp=major_pp)


def user_days(t: Tables, as_of: str = AS_OF, rates: DataFrame | None = None, day_risk: DataFrame | None = None) -> DataFrame:
    """Trades and payments of each user-day, from which the daily and the wide table are laid out."""
    return activity.user_days(trade_days(t, rates), payment_days(t, as_of, major_pp=True, day_risk=day_risk))


def daily(t: Tables, as_of: str = AS_OF, merge_rows: bool = False) -> DataFrame:
    return activity.activity_daily(trade_days(t), payment_days(t, as_of), merge_rows=merge_rows)


def popularity(t: Tables) -> DataFrame:
    return shared(t, "popularity", ("cashier", "accounts"), lambda: pay.issuer_popularity(t.cashier, t.accounts))


def rarest(t: Tables, issuers: DataFrame | None = None) -> DataFrame:
    """Rarest card issuer per user; ``issuers`` is the issuer popularity if it was saved before."""
    if issuers:
        return pay.rarest_issuer(t.accounts, t.cashier, issuers)
    return shared(t, "rarest", ("cashier", "accounts"), lambda: pay.rarest_issuer(t.accounts, t.cashier, popularity(t)))


def totals(t: Tables, issuers: DataFrame | None = None) -> DataFrame:
    return activity.activity_totals(t.bo_pnl, t.payments, t.mt5_deals, t.mt5_accounts, t.fx_rates, rarest(t, issuers))


def summary(t: Tables, carry_forward: bool = False, end: str = SUMMARY_END) -> DataFrame:
    return activity.user_daily_summary(
        t.bo_pnl, t.payments, t.mt5_deals, t.mt5_accounts, t.fx_rates, end=end, carry_forward=carry_forward
    )


def top_results(t: Tables, end: str = SUMMARY_END) -> DataFrame:
    """Daily top winners and losers over the days of the daily summary."""
    return monitoring.top_winners_losers(trading.bo_results(t.bo_pnl, activity.START, end), _mt5_days(t, end))


def _mt5_days(t: Tables, end: str) -> DataFrame:
    return trading.mt5_trade_totals(t.mt5_deals, t.mt5_accounts, t.fx_rates, ["binary_user_id", "date"], activity.START, end)


def top_result_parts(t: Tables, end: str = SUMMARY_END) -> DataFrame:
    """What each daily top result is made of."""
    return alerts.winner_breakdown(top_results(t, end), t.bo_pnl, _mt5_days(t, end))
