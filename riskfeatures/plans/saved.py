"""End-to-end jobs that save their results as tables in the shared folder.

* :func:`fraud_label_chain` - watch lists to training dataset, one saved table per stage.
* :func:`label_table` - one table of that chain, built from the saved ones before it.
* :func:`watchlist_import` - the identifiers of separately exported watch lists, with a report.
* :func:`feature_tables_build` - every feature table for one as-of date, with a report.
* :func:`payments_validated` - a clean payments table plus a quarantine of failing rows.

All of them replace their tables on a rerun and skip stages that are already complete,
so a stopped run resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfeatures.operators import activity, labels, signup
from riskfeatures.operators import payments as pay
from riskfeatures.plans import features
from riskfeatures.plans.staged import Stage, job_key, month_column, run_stages, save_stages
from riskfeatures.sources.lists import load_exports
from riskfeatures.sources.sinks import stage_path, write_table
from riskfeatures.sources.tables import Tables, table_path, table_version


def _versions(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> list:
    """What changes when any of these input tables is rewritten, so saved stages follow their inputs."""
    return [(name, *table_version(spark, table_path(data_dir, name))) for name in names]


LABEL_INPUTS = ("watchlists", "accounts", "profiles", "mt5_accounts")
FEATURE_INPUTS = (*LABEL_INPUTS, "trades", "bo_pnl", "payments", "cashier", "processor_risk", "mt5_deals", "fx_rates")


def _label_chain(spark: SparkSession, data_dir: str, fraction: float, joined_from: str, seed: int) -> tuple[str, list[Stage]]:
    """Key and stages of the labelling chain; each stage reads the saved table of the one before."""
    t = Tables(spark, data_dir)
    key = job_key(data_dir, fraction=fraction, joined_from=joined_from, seed=seed, inputs=_versions(spark, data_dir, LABEL_INPUTS))
    return key, [
        ("tokens", lambda s: labels.watchlist_tokens(t.watchlists), None),
        ("flagged_users", lambda s: labels.flagged_users(s["tokens"], t.accounts, t.profiles), None),
        ("labels", lambda s: labels.label_sample(s["flagged_users"], t.profiles, fraction, joined_from, seed), None),
        (
            "training_dataset",
            lambda s: labels.training_dataset(signup.signup_features(t.profiles, t.accounts, t.mt5_accounts), s["labels"]),
            None,
        ),
    ]


def fraud_label_chain(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, joined_from: str = "2022-01-01", seed: int = 42, resume: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Tokens, flagged users, labels and training dataset, each saved; returns (dataset, report)."""
    key, stages = _label_chain(spark, data_dir, fraction, joined_from, seed)
    saved, report = run_stages(spark, "fraud_label_chain", key, stages, resume)
    return saved["training_dataset"], report


def label_table(
    spark: SparkSession, data_dir: str, name: str, replace: bool = True,
    fraction: float = 0.05, joined_from: str = "2022-01-01", seed: int = 42,
) -> DataFrame:
    """The saved ``tokens``, ``flagged_users``, ``labels`` or ``training_dataset`` table of the labelling chain.

    Tables before it are read if they were saved for the same inputs, and written if not.  The
    table itself is replaced unless ``replace`` is off, as for jobs that only read it.
    """
    key, stages = _label_chain(spark, data_dir, fraction, joined_from, seed)
    names = [stage[0] for stage in stages]
    needed = stages[: names.index(name) + 1]
    return save_stages(spark, "fraud_label_chain", key, needed, replace=name if replace else None)[name]


def watchlist_import(spark: SparkSession, exports: dict[str, str], folder: str) -> tuple[DataFrame, DataFrame]:
    """Load separately exported watch lists, given as ``{list name: path}``, into tables under ``folder``.

    Returns both tables as saved: ``tokens``, every identifier with the list it stands in and the number of
    that list's cells holding it; and ``report``, one row per list with the reason if it could not be
    read.  An unreadable list does not stop the others.  A rerun replaces both tables.
    """
    cells, report = load_exports(spark, exports)
    write_table(labels.tokens_by_list(cells), f"{folder}/tokens", sort_by=["list_name", "loginid"])
    write_table(report.coalesce(1), f"{folder}/report")
    return spark.read.parquet(f"{folder}/tokens"), spark.read.parquet(f"{folder}/report")


def feature_tables_build(spark: SparkSession, data_dir: str, as_of: str = features.AS_OF, resume: bool = True) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build and save the seven feature tables for ``as_of``; dated tables are partitioned by month.

    Inputs are read with their declared schemas and the job stops on a mismatch before
    anything is written.  What several tables need is saved first: the risk of assets and
    processors per day, the popularity of card issuers, and the trades and payments of each user-day.
    """
    t = Tables(spark, data_dir, check=True)
    for name in FEATURE_INPUTS:
        t.get(name)

    def by_month(df: DataFrame) -> DataFrame:
        return df.withColumn("month", month_column("date"))

    job = "feature_tables_build"
    key = job_key(data_dir, as_of=as_of, inputs=_versions(spark, data_dir, FEATURE_INPUTS))
    parts = save_stages(spark, job, key, [
        ("asset_days", lambda s: features.win_rate(t), None),
        ("processor_days", lambda s: features.processor_risk(t, as_of), None),
        ("issuers", lambda s: features.popularity(t), None),
        ("user_days", lambda s: features.user_days(t, as_of, s["asset_days"], s["processor_days"]), None),
    ], resume, sort_by=None)
    days = parts["user_days"]

    def wide_days() -> DataFrame:
        return activity.issuer_risk_of_days(days, t.profiles, parts["issuers"])

    stages = [
        ("signup_features", lambda s: features.signup_rows(t), None),
        ("training_dataset", lambda s: labels.training_dataset(s["signup_features"], features.label_rows(t)), None),
        ("activity_narrow", lambda s: by_month(features.narrow(t, as_of, rates=parts["asset_days"], day_risk=parts["processor_days"])), ["month"]),
        ("activity_daily", lambda s: by_month(activity.daily_layout(days, ordered=False)), ["month"]),
        ("activity_wide", lambda s: by_month(activity.wide_layout(wide_days(), ordered=False)), ["month"]),
        ("activity_totals", lambda s: features.totals(t, parts["issuers"]), None),
        ("user_daily_summary", lambda s: by_month(features.summary(t)), ["month"]),
    ]
    return run_stages(spark, job, key, stages, resume)


def save(spark: SparkSession, rows: DataFrame, job: str, data_dir: str, table: str) -> DataFrame:
    """Replace a job's table with ``rows`` and return it as saved."""
    path = stage_path(spark, job, job_key(data_dir), table)
    write_table(rows, path)
    return spark.read.parquet(path)


def payments_validated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean payments table and the quarantine; returns both as saved."""
    clean, quarantine = pay.validate_payments(Tables(spark, data_dir).payments)
    key = job_key(data_dir)
    clean_path = stage_path(spark, "payments_validated", key, "payments")
    quarantine_path = stage_path(spark, "payments_validated", key, "quarantine")
    write_table(clean, clean_path)
    write_table(quarantine, quarantine_path)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


__all__ = ["fraud_label_chain", "label_table", "watchlist_import", "feature_tables_build", "payments_validated"]
