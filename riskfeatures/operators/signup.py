"""Per-user signup features: profile flags, account roll-ups and email-domain popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeatures.functions.identifiers import CRYPTO_CURRENCIES, email_domain
from riskfeatures.functions.numeric import ratio_rounded

SIGNUP_COLUMNS = [
    "binary_user_id", "residence", "date_joined", "gender", "email", "domain_popularity",
    "email_verified", "has_social_signup", "is_affiliated", "is_pa", "is_affiliate",
    "has_trade", "has_deposit", "has_withdrawal", "count_real_bo_accounts",
    "count_crypto_bo_accounts", "count_fiat_bo_accounts", "same_joined_birth", "count_real_mt5_login",
]


def _flag(c) -> F.Column:
    return F.when(F.coalesce(c, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("long")


def account_rollup(accounts: DataFrame, crypto_codes: tuple[str, ...] = CRYPTO_CURRENCIES) -> DataFrame:
    """Per non-NULL user: logins, crypto / fiat / currency-less counts, birthday-signup flag, birth date."""
    code = F.col("currency_code")
    is_crypto = code.isin(*crypto_codes)
    birthday = (F.month("date_joined") == F.month("date_of_birth")) & (
        F.dayofmonth("date_joined") == F.dayofmonth("date_of_birth")
    )
    return (
        accounts.where(F.col("binary_user_id").isNotNull())
        .groupBy("binary_user_id")
        .agg(
            F.count(F.lit(1)).alias("login_count"),
            F.count_if(F.coalesce(is_crypto, F.lit(False))).alias("crypto_count"),
            F.count_if(code.isNotNull() & ~is_crypto).alias("fiat_count"),
            F.count_if(code.isNull()).alias("null_currency_count"),
            F.max(F.when(F.coalesce(birthday, F.lit(False)), 1).otherwise(0)).cast("long").alias("same_joined_birth"),
            F.min("date_of_birth").alias("date_of_birth"),
        )
    )


def mt5_account_rollup(mt5_accounts: DataFrame) -> DataFrame:
    """Per non-NULL user: second-platform logins and first registration (NULL if any is unknown)."""
    return (
        mt5_accounts.where(F.col("binary_user_id").isNotNull())
        .groupBy("binary_user_id")
        .agg(
            F.count(F.lit(1)).alias("count_real_mt5_login"),
            F.when(F.count("registration_ts") == F.count(F.lit(1)), F.min("registration_ts")).alias(
                "first_real_mt5_registration_ts"
            ),
        )
    )


def domain_popularity(profiles: DataFrame) -> DataFrame:
    """Share of a residence's profiles on each email domain (NULL domain included), 5 decimals.

    Residence totals come from a second, tiny aggregation joined back, instead of a window
    over residence that would put every domain of a big country into one task.
    """
    pairs = (
        profiles.where(F.col("residence").isNotNull())
        .select("residence", email_domain(F.col("email")).alias("domain"))
        .groupBy("residence", "domain")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    totals = pairs.groupBy("residence").agg(F.sum("cnt").alias("total"))
    return pairs.join(totals, "residence").select(
        "residence", "domain", ratio_rounded(F.col("cnt"), F.col("total"), 5).alias("domain_popularity")
    )


def profile_flags(profiles: DataFrame) -> DataFrame:
    ud = "user_date"
    return profiles.select(
        "binary_user_id",
        "residence",
        F.col(f"{ud}.joined").alias("date_joined"),
        "gender",
        "email",
        _flag(F.col("email_verified")).alias("email_verified"),
        _flag(F.col("has_social_signup")).alias("has_social_signup"),
        _flag(F.col("aff_status") == "affiliated").alias("is_affiliated"),
        _flag(F.col("isUser.PA")).alias("is_pa"),
        _flag(F.col("isUser.Affiliate")).alias("is_affiliate"),
        _flag(F.col(f"{ud}.first_trade").isNotNull()).alias("has_trade"),
        _flag(F.col(f"{ud}.first_deposit").isNotNull()).alias("has_deposit"),
        _flag(F.col(f"{ud}.first_withdrawal").isNotNull()).alias("has_withdrawal"),
        email_domain(F.col("email")).alias("_domain"),
    )


def signup_features(
    profiles: DataFrame,
    accounts: DataFrame,
    mt5_accounts: DataFrame,
    count_flags: bool = False,
    keep_birth_date: bool = False,
) -> DataFrame:
    """One row of signup features per profile.

    By default the crypto and fiat counts both equal the user's number of accounts (each
    counts a flag that is never NULL); ``count_flags`` counts accounts by currency
    instead, a NULL currency being neither.
    """
    acc = account_rollup(accounts)
    mt5 = mt5_account_rollup(mt5_accounts).select("binary_user_id", "count_real_mt5_login")
    pop = domain_popularity(profiles).withColumnRenamed("domain", "_domain")
    base = profile_flags(profiles)
    joined = base.join(acc, "binary_user_id", "left").join(mt5, "binary_user_id", "left").join(
        pop, ["residence", "_domain"], "left"
    )
    logins = F.coalesce(F.col("login_count"), F.lit(0)).cast("long")
    crypto = F.coalesce(F.col("crypto_count"), F.lit(0)).cast("long") if count_flags else logins
    fiat = F.coalesce(F.col("fiat_count"), F.lit(0)).cast("long") if count_flags else logins
    cols = [
        F.col("binary_user_id"), F.col("residence"), F.col("date_joined"), F.col("gender"), F.col("email"),
        F.col("domain_popularity"), F.col("email_verified"), F.col("has_social_signup"), F.col("is_affiliated"),
        F.col("is_pa"), F.col("is_affiliate"), F.col("has_trade"), F.col("has_deposit"), F.col("has_withdrawal"),
        logins.alias("count_real_bo_accounts"), crypto.alias("count_crypto_bo_accounts"),
        fiat.alias("count_fiat_bo_accounts"),
        F.coalesce(F.col("same_joined_birth"), F.lit(0)).cast("long").alias("same_joined_birth"),
        F.coalesce(F.col("count_real_mt5_login"), F.lit(0)).cast("long").alias("count_real_mt5_login"),
    ]
    if keep_birth_date:
        cols.append(F.col("date_of_birth"))
    return joined.select(*cols)


def signup_features_demo(profiles: DataFrame, accounts: DataFrame, mt5_accounts: DataFrame, login_trades: DataFrame) -> DataFrame:
    """Signup features with ``has_vr_trade``: whether the user ever traded on a demo login."""
    demo = accounts.where(F.col("loginid").startswith("VRTC") & F.col("binary_user_id").isNotNull()).select("loginid", "binary_user_id")
    traded = demo.join(login_trades.select("loginid"), "loginid", "left_semi").select("binary_user_id").distinct()
    features = signup_features(profiles, accounts, mt5_accounts).join(traded.withColumn("_vr", F.lit(1)), "binary_user_id", "left")
    at = SIGNUP_COLUMNS.index("has_trade") + 1
    flag = F.coalesce("_vr", F.lit(0)).cast("long").alias("has_vr_trade")
    return features.select(*SIGNUP_COLUMNS[:at], flag, *SIGNUP_COLUMNS[at:])


def _completed_years(birth: F.Column, day: F.Column) -> F.Column:
    """Whole years from ``birth`` to ``day``; a 29 February birthday completes on 1 March."""
    not_yet = (F.month(day) < F.month(birth)) | (
        (F.month(day) == F.month(birth)) & (F.dayofmonth(day) < F.dayofmonth(birth))
    )
    return (F.year(day) - F.year(birth) - F.when(not_yet, 1).otherwise(0)).cast("int")


def signup_age_features(
    profiles: DataFrame, accounts: DataFrame, mt5_accounts: DataFrame, as_of: str = "2022-08-31"
) -> DataFrame:
    """Signup features plus age at signup and at ``as_of``, from the earliest account birth date."""
    feats = signup_features(profiles, accounts, mt5_accounts, keep_birth_date=True)
    birth = F.col("date_of_birth")
    return feats.select(
        *SIGNUP_COLUMNS,
        _completed_years(birth, F.col("date_joined")).alias("age_at_signup"),
        _completed_years(birth, F.to_date(F.lit(as_of))).alias("age_as_of"),
    )
