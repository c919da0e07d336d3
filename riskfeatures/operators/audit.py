"""Checks on a finished training dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_statuses(dataset: DataFrame, account_status: DataFrame) -> DataFrame:
    """Account status of every dataset row; NULL for users with none; duplicates kept."""
    return dataset.join(account_status, "binary_user_id", "left").select("status_code")


def _dataset_profiles(dataset: DataFrame, profiles: DataFrame) -> DataFrame:
    return profiles.join(dataset.select("binary_user_id"), "binary_user_id", "left_semi")


def audit_latest_withdrawal(dataset: DataFrame, profiles: DataFrame) -> DataFrame:
    """Latest last-withdrawal date among dataset users; always one row."""
    return _dataset_profiles(dataset, profiles).agg(F.max("user_date.last_withdrawal").alias("last_withdrawal"))


def audit_latest_withdrawer(dataset: DataFrame, profiles: DataFrame) -> DataFrame:
    """Whole profile of the dataset user who withdrew last (ties: smallest id; NULL dates last).

    A global top-1: Spark keeps the best row per partition and merges them, so no
    single-partition window is needed.
    """
    return (
        _dataset_profiles(dataset, profiles)
        .orderBy(F.desc_nulls_last("user_date.last_withdrawal"), F.asc("binary_user_id"))
        .limit(1)
        .select(*profiles.columns)
    )


def audit_signup_cohorts(dataset: DataFrame) -> DataFrame:
    """Dataset rows per signup year; the year is 1 January of that year, NULL its own group."""
    return dataset.groupBy(F.trunc("date_joined", "year").alias("year")).agg(F.count(F.lit(1)).alias("count"))
