"""Every job as a function of ``(spark, data_dir)``: read the inputs, return the result.

These are the entry points a scheduler or notebook calls; each reads only the tables it
needs from ``data_dir`` and hands them to the operators, which stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeatures.operators import (
    activity, alerts, audit, candidates, copied_trades, early_activity, feature_report, flows, labels, list_repairs, models, monitoring,
    score_report, signup, trading,
)
from riskfeatures.operators import payments as pay
from riskfeatures.plans import features, saved, summary_refresh
from riskfeatures.plans.staged import job_key
from riskfeatures.sources.sinks import stage_path, state_key, write_table
from riskfeatures.sources.tables import Tables
from riskfeatures.streaming import jobs as streams


# ---------------------------------------------------------------- money flow


def p2p_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money received and sent per user since 2022-01-01."""
    return flows.p2p_flow(Tables(spark, data_dir).transfers)


def p2p_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer count, amount and first and last time per sender-receiver pair."""
    return flows.p2p_pair_totals(Tables(spark, data_dir).transfers)


# ---------------------------------------------------------------- labels


def watchlist_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identifier tokens over all watch lists, saved as the table that flagged users are matched with."""
    return saved.label_table(spark, data_dir, "tokens")


def audit_token_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw watch-list cell beside its tokens."""
    return labels.audit_token_split(Tables(spark, data_dir).watchlists)


def classify_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct token with its login, email and user-id tests."""
    return labels.classify_identifiers(labels.watchlist_tokens(Tables(spark, data_dir).watchlists))


def flagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users matched by watch-list tokens, saved as the table that labels are drawn from."""
    return saved.label_table(spark, data_dir, "flagged_users")


def label_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged users labelled 1 plus a repeatable 5% sample of recent unflagged signups labelled 0, saved."""
    return saved.label_table(spark, data_dir, "labels")


def label_sample_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with the join-date floor applied to positives as well."""
    return features.label_rows(Tables(spark, data_dir), filter_positives=True)


def watchlist_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users meant by watch-list entries that match nobody as written."""
    t = Tables(spark, data_dir)
    tokens = labels.watchlist_tokens(t.watchlists)
    return list_repairs.watchlist_repairs(labels.token_matches(tokens, t.accounts, t.profiles), tokens, t.accounts, t.profiles)


# ---------------------------------------------------------------- signup features


def signup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of signup features per profile."""
    t = Tables(spark, data_dir)
    return signup.signup_features(t.profiles, t.accounts, t.mt5_accounts)


def signup_features_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup features with crypto and fiat accounts counted by currency."""
    t = Tables(spark, data_dir)
    return signup.signup_features(t.profiles, t.accounts, t.mt5_accounts, count_flags=True)


def signup_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup features with age at signup and at 2022-08-31."""
    t = Tables(spark, data_dir)
    return signup.signup_age_features(t.profiles, t.accounts, t.mt5_accounts)


def signup_features_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup features with a flag for users who ever traded on a demo account."""
    t = Tables(spark, data_dir)
    return signup.signup_features_demo(t.profiles, t.accounts, t.mt5_accounts, t.login_trades)


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: logins by currency kind and the birthday-signup flag."""
    return signup.account_rollup(Tables(spark, data_dir).accounts).drop("date_of_birth")


def mt5_account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: second-platform logins and first registration time."""
    return signup.mt5_account_rollup(Tables(spark, data_dir).mt5_accounts)


def domain_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each residence's profiles per email domain."""
    return signup.domain_popularity(Tables(spark, data_dir).profiles)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup features of every labelled user, plus the label, saved for the audits."""
    return saved.label_table(spark, data_dir, "training_dataset")


def early_fraud_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each labelled user did in the first 30 days after joining, plus the label, saved."""
    t = Tables(spark, data_dir)
    rows = early_activity.early_fraud_dataset(
        features.label_rows(t, filter_positives=True), t.profiles, t.accounts, t.trades, t.payments, t.cashier, t.transfers
    )
    return saved.save(spark, rows, "early_fraud_dataset", data_dir, "dataset")


# ---------------------------------------------------------------- audits of the training dataset


def _saved_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training dataset as last saved for these inputs; built first if it never was."""
    return saved.label_table(spark, data_dir, "training_dataset", replace=False)


def audit_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account statuses of every training-dataset user; NULL for users with none."""
    return audit.audit_statuses(_saved_dataset(spark, data_dir), Tables(spark, data_dir).account_status)


def audit_latest_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest last-withdrawal date among training-dataset users."""
    return audit.audit_latest_withdrawal(_saved_dataset(spark, data_dir), Tables(spark, data_dir).profiles)


def audit_latest_withdrawer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profile of the training-dataset user who withdrew last."""
    return audit.audit_latest_withdrawer(_saved_dataset(spark, data_dir), Tables(spark, data_dir).profiles)


def audit_signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-dataset rows per signup year."""
    return audit.audit_signup_cohorts(_saved_dataset(spark, data_dir))


def feature_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each signup feature alone separates flagged from unflagged users."""
    return feature_report.feature_leak_report(_saved_dataset(spark, data_dir))


# ---------------------------------------------------------------- trades, processors, payments

AS_OF = features.AS_OF


def asset_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client win rate per options asset-day over the asset's last 31 active days."""
    return features.win_rate(Tables(spark, data_dir))


def asset_win_rate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client win rate per options asset-day over the last 31 calendar days."""
    return features.win_rate(Tables(spark, data_dir), frame="days")


def trade_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count, whole-number PnL and highest asset risk per day, user and platform."""
    t = Tables(spark, data_dir)
    return trading.trade_activity(t.trades, features.win_rate(t))


def processor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved and processed card attempts per day, processor family and processor."""
    return pay.processor_daily(Tables(spark, data_dir).cashier, as_of=AS_OF)


def processor_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving approval rate per processor over its last 31 day-family rows."""
    return pay.processor_success_rate(pay.processor_daily(Tables(spark, data_dir).cashier, as_of=AS_OF))


def processor_success_rate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate per processor over the last 31 calendar days."""
    return pay.processor_success_rate(pay.processor_daily(Tables(spark, data_dir).cashier, as_of=AS_OF), frame="days")


def processor_risk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor-day rows with success rate and the risk rank and level valid that day."""
    t = Tables(spark, data_dir)
    return pay.processor_risk_lookup(pay.processor_success_rate(pay.processor_daily(t.cashier, as_of=AS_OF)), t.processor_risk)


def payment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit or withdrawal count, signed value and highest processor rank per day, user, platform, action."""
    return features.payment_rows(Tables(spark, data_dir))


def activity_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow feature table: trade and payment rows per day, user, platform and action."""
    t = Tables(spark, data_dir)
    return activity.activity_narrow(trading.trade_activity(t.trades, features.win_rate(t)), features.payment_rows(t))


def activity_narrow_unique_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow feature table counting each payment once with its processor's highest rank of the day."""
    t = Tables(spark, data_dir)
    return activity.activity_narrow(trading.trade_activity(t.trades, features.win_rate(t)), features.payment_rows(t, unique=True))


def activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feature table: trade, deposit and withdrawal measures per user-day."""
    return features.daily(Tables(spark, data_dir), merge_rows=False)


def activity_daily_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feature table with one row per user-day."""
    return features.daily(Tables(spark, data_dir), merge_rows=True)


def activity_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide feature table with dominant processor and residence-wide card-issuer risk."""
    t = Tables(spark, data_dir)
    trades_side = activity.trade_side(t.trades, features.win_rate(t))
    side = activity.payment_side(features.payments_with_risk(t), major_pp=True)
    side = activity.issuer_risk_as_written(side, t.profiles, pay.issuer_popularity(t.cashier, t.accounts))
    return activity.activity_wide(trades_side, side)


def activity_wide_user_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide feature table with the card-issuer risk taken per user."""
    t = Tables(spark, data_dir)
    trades_side = activity.trade_side(t.trades, features.win_rate(t))
    side = activity.payment_side(features.payments_with_risk(t), major_pp=True)
    rarest = pay.rarest_issuer(t.accounts, t.cashier, pay.issuer_popularity(t.cashier, t.accounts))
    side = activity.issuer_risk_per_user(side, rarest)
    return activity.activity_wide(trades_side, side)


def issuer_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card issuer's share of its residence's attempts, and the issuer risk."""
    t = Tables(spark, data_dir)
    return pay.issuer_popularity(t.cashier, t.accounts)


def rarest_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the lowest popularity among the card issuers its logins used."""
    return features.rarest(Tables(spark, data_dir))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: trade risk and main asset per platform, main currency, processor and risk per payment action."""
    t = Tables(spark, data_dir)
    return activity.user_risk_profile(t.trades, features.win_rate(t), features.payments_with_risk(t))


# ---------------------------------------------------------------- totals and daily summary


def activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active user since 2022-06-01: options, cash and second-platform totals and rarest-issuer popularity."""
    t = Tables(spark, data_dir)
    return activity.activity_totals(t.bo_pnl, t.payments, t.mt5_deals, t.mt5_accounts, t.fx_rates, features.rarest(t))


def user_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user-day in the first half of 2022: daily and running measures and combined totals."""
    return features.summary(Tables(spark, data_dir))


def user_daily_summary_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary whose running totals carry over idle days."""
    return features.summary(Tables(spark, data_dir), carry_forward=True)


def moving_average_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """7- and 30-day moving averages of deposits, withdrawals, turnover and PnL per user-day."""
    return activity.moving_average_metrics(features.summary(Tables(spark, data_dir)))


def mt5_trade_totals_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-platform PnL per user-day with the latest known USD rate."""
    t = Tables(spark, data_dir)
    return trading.mt5_trade_totals(
        t.mt5_deals, t.mt5_accounts, t.fx_rates, ["binary_user_id", "date"], "2022-01-01", "2022-07-01", fx="asof"
    )


def mt5_login_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second-platform login since 2022-06-01: closed PnL in USD, winning deals and deals."""
    t = Tables(spark, data_dir)
    totals = trading.mt5_trade_totals(t.mt5_deals, t.mt5_accounts, t.fx_rates, ["login", "binary_user_id"], "2022-06-01")
    return totals.select(
        "login", "binary_user_id", F.coalesce("mt5_pnl_usd", F.lit(0)).cast("decimal(38,4)").alias("mt5_pnl_usd"),
        "mt5_win_count", F.col("mt5_contract_count").alias("mt5_number_of_trades"),
    )


# ---------------------------------------------------------------- monitoring


def _company(t: Tables) -> DataFrame:
    return monitoring.company_daily_metrics(t.trades, t.bo_pnl, t.mt5_deals, t.payments, t.transfers)


def company_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide numbers per calendar day."""
    return _company(Tables(spark, data_dir))


def metric_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a company metric is over three standard deviations from its previous 30 days."""
    return monitoring.metric_anomaly_days(_company(Tables(spark, data_dir)))


def metric_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead trend forecasts of every company metric, and a week past the last day."""
    return monitoring.metric_forecast(_company(Tables(spark, data_dir)))


def outsized_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days depositing over three times the usual top daily deposit."""
    return monitoring.outsized_deposits(Tables(spark, data_dir).payments)


def outsized_deposit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals and trading of outsized depositors in the week after the deposit."""
    t = Tables(spark, data_dir)
    return monitoring.outsized_deposit_outcomes(monitoring.outsized_deposits(t.payments), t.payments, t.bo_pnl, t.mt5_deals, t.mt5_accounts)


def group_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute processor windows with at least five distinct depositors."""
    return monitoring.group_deposits(Tables(spark, data_dir).payments)


def top_cash_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten largest depositors and withdrawers and their share."""
    return monitoring.top_cash_movers(Tables(spark, data_dir).payments)


def top_winners_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten users with the highest and lowest combined client PnL."""
    return features.top_results(Tables(spark, data_dir))


def winner_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each user is among the daily top winners or losers."""
    return monitoring.winner_recurrence(features.top_results(Tables(spark, data_dir)))


def winner_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top results split by options symbol and second platform."""
    return features.top_result_parts(Tables(spark, data_dir))


def market_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traders, volumes, client results and win rate per day and market."""
    t = Tables(spark, data_dir)
    return alerts.market_daily_metrics(t.trades, t.bo_pnl)


def watched_group_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual days of separately watched groups of instruments."""
    return alerts.watched_group_anomalies(Tables(spark, data_dir).bo_pnl)


def compliance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days with an outsized or group deposit, a top win or money from a flagged user, saved as one table."""
    t = Tables(spark, data_dir)
    rows = alerts.compliance_alerts(t.payments, t.transfers, features.flagged(t), features.top_results(t))
    return saved.save(spark, rows, "compliance_alerts", data_dir, "alerts")


def watchlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unflagged users with many cards, sudden big trades or a flagged user's email; also saved as a list for review."""
    t = Tables(spark, data_dir)
    rows = candidates.watchlist_candidates(features.flagged(t), t.accounts, t.cashier, t.bo_pnl)
    found = saved.save(spark, rows, "watchlist_candidates", data_dir, "candidates")
    saved.save(spark, candidates.review_list(found), "watchlist_candidates", data_dir, "review_list")
    return found


def instrument_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options asset-days with unusual turnover, contracts, client PnL or traders."""
    return monitoring.instrument_anomaly_days(Tables(spark, data_dir).bo_pnl)


def action_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, transitions between the action mixes of consecutive active days."""
    return monitoring.action_sequence_features(features.narrow(Tables(spark, data_dir)))


def similar_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users who stake similar amounts on the same assets on the same days."""
    t = Tables(spark, data_dir)
    return copied_trades.similar_trades(copied_trades.stakes_per_asset_day(t.login_trades, t.accounts))


# ---------------------------------------------------------------- money-flow graph


def transfer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of users linked by transfers since 2022-01-01."""
    return flows.transfer_rings(Tables(spark, data_dir).transfers)


def multi_hop_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reached by money from flagged users within three time-ordered transfers."""
    t = Tables(spark, data_dir)
    return flows.multi_hop_money_flow(t.transfers, features.flagged(t))


def flagged_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, money exchanged with flagged users since 2022-01-01."""
    t = Tables(spark, data_dir)
    return flows.flagged_counterparties(t.transfers, features.flagged(t))


# ---------------------------------------------------------------- saved tables


def approx_major_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate most frequent currency and processor per day, user and payment action."""
    return pay.approx_major_values(pay.classify_payments(Tables(spark, data_dir).payments))


def payments_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments, one row per payment id; failing rows go to a quarantine table."""
    clean, _ = saved.payments_validated(spark, data_dir)
    return clean


def fraud_label_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch lists to saved training dataset, every stage saved as a table."""
    dataset, _ = saved.fraud_label_chain(spark, data_dir)
    return dataset


def feature_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save all feature tables for 2022-08-31; returns their row counts."""
    _, report = saved.feature_tables_build(spark, data_dir)
    return report


def user_daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily summary, here up to 2022-09-01, with new and changed days merged in."""
    root = stage_path(spark, "user_daily_summary_refresh", state_key(summary_refresh.STATE_VERSION, data_dir), "summary")
    return summary_refresh.refresh_daily_summary(spark, Tables(spark, data_dir), root, end="2022-09-01")


# ---------------------------------------------------------------- streams


def stream_daily_cash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client deposit and withdrawal totals per user and day, maintained from a payments stream."""
    return streams.stream_daily_cash_totals(spark, data_dir)


def stream_processor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card attempts per day, family and processor, maintained from a cashier stream."""
    return streams.stream_processor_daily(spark, data_dir)


def stream_p2p_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user peer-to-peer flow maintained from a transfers stream."""
    return streams.stream_p2p_flow(spark, data_dir)


def stream_watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of flagged users, matched as payments stream in."""
    return streams.stream_watchlist_matches(spark, data_dir, features.flagged(Tables(spark, data_dir)))


# ---------------------------------------------------------------- fraud scores


def _scored(spark: SparkSession, data_dir: str, job: str, feats: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Scores of all users in ``feats``; the features are saved first, since fitting and scoring both read them."""
    key = job_key(data_dir, seed=models.SEED)
    table = stage_path(spark, job, key, "features")
    write_table(feats, table)
    feats = spark.read.parquet(table)
    model = models.fit_or_load(spark, feats, labels_df, stage_path(spark, job, key, "model"))
    out = stage_path(spark, job, key, "scores")
    write_table(models.score(model, feats), out)
    return spark.read.parquet(out)


def _totals_features(t: Tables) -> DataFrame:
    return models.totals_feature_columns(features.totals(t).where(F.col("binary_user_id").isNotNull()))


def profile_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud score per profile from signup features alone."""
    t = Tables(spark, data_dir)
    feats = models.signup_feature_columns(features.signup_rows(t))
    return _scored(spark, data_dir, "profile_score_model", feats, features.label_rows(t, filter_positives=True))


def activity_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud score per recently active user from trading and cash totals."""
    t = Tables(spark, data_dir)
    feats = _totals_features(t)
    return _scored(spark, data_dir, "activity_score_model", feats, features.label_rows(t, filter_positives=True))


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud score per profile from signup features and activity totals together."""
    t = Tables(spark, data_dir)
    signup_f = models.signup_feature_columns(features.signup_rows(t))
    totals = features.totals(t).where(F.col("binary_user_id").isNotNull())
    profiles_totals = t.profiles.select("binary_user_id").join(totals, "binary_user_id", "left")
    feats = signup_f.join(models.totals_feature_columns(profiles_totals), "binary_user_id", "left")
    return _scored(spark, data_dir, "fraud_score_model", feats, features.label_rows(t, filter_positives=True))


def platform_score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate fraud scores for the options platform and the second platform."""
    t = Tables(spark, data_dir)
    labels_df = features.label_rows(t, filter_positives=True)
    totals = features.totals(t).where(F.col("binary_user_id").isNotNull())
    parts = []
    for platform, active, prefix in (("bo", "bo_contract_count", ("bo_",)), ("mt5", "mt5_number_of_trades", ("mt5_",))):
        feats = models.totals_feature_columns(totals.where(F.col(active) > 0), prefixes=prefix)
        scored = _scored(spark, data_dir, f"platform_score_models_{platform}", feats, labels_df)
        parts.append(scored.select("binary_user_id", F.lit(platform).alias("platform"), "score"))
    return parts[0].unionByName(parts[1])


def sequence_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud score per user from the transitions between the action mixes of its active days."""
    t = Tables(spark, data_dir)
    seq = monitoring.action_sequence_features(features.narrow(t))
    feats = models.sequence_feature_columns(seq)
    return _scored(spark, data_dir, "sequence_score_model", feats, features.label_rows(t, filter_positives=True))


def score_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of four fraud scores on the same held-out users, saved as a report."""
    jobs = (profile_score_model, activity_score_model, fraud_score_model, sequence_score_model)
    scores = {job.__name__: job(spark, data_dir) for job in jobs}
    labelled = features.label_rows(Tables(spark, data_dir), filter_positives=True)
    report = score_report.score_report(scores, labelled.where(models.held_out(F.col("binary_user_id"))))
    return saved.save(spark, report, "score_model_report", data_dir, "report")


def cash_cycling(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days that withdrew most of a week's deposits with little trading."""
    t = Tables(spark, data_dir)
    return monitoring.cash_cycling(t.payments, t.bo_pnl, t.mt5_deals, t.mt5_accounts)
