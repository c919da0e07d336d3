"""Cash movements, card processors and card issuers."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.functions.numeric import money, ratio_rounded
from riskfeatures.functions.processors import PROCESSOR_FAMILIES, processor_family, processor_name
from riskfeatures.functions.timeutil import utc_date
from riskfeatures.operators.common import before, since

START = "2022-01-01"
AS_OF = "2022-08-31"

DEPOSIT_CATEGORIES = ("Client Deposit", "Payment Agent Deposit")
WITHDRAWAL_CATEGORIES = ("Client Withdrawal", "Payment Agent Withdrawal")
CLIENT_DEPOSIT = "Client Deposit"
CLIENT_WITHDRAWAL = "Client Withdrawal"
KNOWN_CATEGORIES = (
    "Client Deposit", "Client Withdrawal", "Payment Agent Deposit", "Payment Agent Withdrawal",
    "Transfer", "Bonus", "Adjustment",
)

# Originating app of a payment (source_id -> offering) and the display names of offerings.
SOURCE_OFFERINGS = {1: "web", 2: "mobile_app", 3: "multipliers_app", 4: "desktop", 5: "partner_api"}
PLATFORM_ALIASES = {"multipliers_app": "Multipliers"}
UNKNOWN_PLATFORM = "others"


def payment_platform(source_id, offerings: dict = SOURCE_OFFERINGS, aliases: dict = PLATFORM_ALIASES):
    """Platform of a payment from its source app; unknown or NULL sources are 'others'."""
    names = {k: aliases.get(v, v) for k, v in offerings.items()}
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    return F.coalesce(F.try_element_at(lookup, source_id), F.lit(UNKNOWN_PLATFORM))


# ---------------------------------------------------------------- card processors


def processor_daily(
    cashier: DataFrame, start: str = START, as_of: str | None = AS_OF, families: tuple[str, ...] = PROCESSOR_FAMILIES
) -> DataFrame:
    """Approved attempts and attempts that reached a processor, per day, family and processor."""
    cond = F.col("transaction_date") >= F.to_date(F.lit(start))
    if as_of:
        cond &= F.col("transaction_date") <= F.to_date(F.lit(as_of))
    return (
        cashier.where(cond)
        .groupBy(
            F.col("transaction_date").alias("date"),
            processor_family(F.col("pp"), families).alias("payment_processor_group"),
            processor_name(F.col("pp")).alias("payment_processor"),
        )
        .agg(
            F.count_if(F.coalesce(F.col("Approved") == "Y", F.lit(False))).alias("approved_count"),
            F.count("TraceID").alias("all_count"),
        )
    )


def processor_success_rate(daily: DataFrame, preceding: int = 30, frame: str = "rows") -> DataFrame:
    """Moving approval rate per processor: its last 31 day-family rows, or the last 31 calendar days.

    The window runs over processor-day aggregates; a processor adds one row per day and
    family, never its raw attempts.
    """
    if frame == "rows":
        w = Window.partitionBy("payment_processor").orderBy("date", "payment_processor_group").rowsBetween(-preceding, 0)
    elif frame == "days":
        w = Window.partitionBy("payment_processor").orderBy(F.unix_date("date")).rangeBetween(-preceding, 0)
    else:
        raise ValueError(frame)
    framed = daily.select(
        "date", "payment_processor_group", "payment_processor",
        F.sum("approved_count").over(w).cast("long").alias("approved"),
        F.sum("all_count").over(w).cast("long").alias("all_transactions"),
    )
    return framed.withColumn("success_rate", ratio_rounded(F.col("approved"), F.col("all_transactions"), 2))


def processor_risk_lookup(success: DataFrame, processor_risk: DataFrame) -> DataFrame:
    """Each processor-day with every risk interval valid that day (both ends inclusive).

    A row matching k intervals appears k times; a row matching none appears once with
    rank 1 and level 'low'.  The interval table is small and fixed, so Spark broadcasts it and
    the range condition is checked beside the equi key.
    """
    risk = processor_risk.select(
        F.col("payment_processor").alias("_pp"), "risk_rank", "level_rank", "date_risk_start", "date_risk_end"
    )
    cond = (success["payment_processor"] == risk["_pp"]) & success["date"].between(
        risk["date_risk_start"], risk["date_risk_end"]
    )
    return success.join(risk, cond, "left").select(
        "date", "payment_processor_group", "payment_processor", "success_rate",
        F.coalesce("risk_rank", F.lit(1)).cast("long").alias("risk_rank"),
        F.coalesce("level_rank", F.lit("low")).alias("level_rank"),
    )


def processor_day_risk(cashier: DataFrame, processor_risk: DataFrame, as_of: str = AS_OF, start: str = START, unique: bool = False) -> DataFrame:
    """Risk ranks per processor and day, ready to attach to payments.

    By default every (family, interval) row of a processor-day is kept, so a payment
    meets each of them; ``unique`` keeps one row per processor-day with the highest rank.
    """
    lookup = processor_risk_lookup(processor_success_rate(processor_daily(cashier, start, as_of)), processor_risk)
    rows = lookup.select("payment_processor", "date", "risk_rank").where(F.col("payment_processor").isNotNull())
    if unique:
        rows = rows.groupBy("payment_processor", "date").agg(F.max("risk_rank").alias("risk_rank"))
    return rows


# ---------------------------------------------------------------- payments


def classify_payments(payments: DataFrame, start: str = START) -> DataFrame:
    """Client and payment-agent deposits and withdrawals since ``start``, with action, day and platform."""
    cat = F.col("category")
    action = F.when(cat.isin(*DEPOSIT_CATEGORIES), F.lit("deposit")).when(
        cat.isin(*WITHDRAWAL_CATEGORIES), F.lit("withdrawal")
    )
    return payments.where(
        cat.isin(*DEPOSIT_CATEGORIES, *WITHDRAWAL_CATEGORIES) & since(F.col("transaction_time"), start)
    ).select(
        utc_date(F.col("transaction_time")).alias("date"),
        "binary_user_id",
        payment_platform(F.col("source_id")).alias("platform"),
        action.alias("action"),
        "amount_usd",
        "currency_code",
        "payment_processor",
    )


def with_processor_risk(classified: DataFrame, day_risk: DataFrame) -> DataFrame:
    """Attach to each payment its processor's highest risk rank of the day and ``times``, how often it counts.

    A payment counts once per risk row of its processor-day, and once when there is none.  The
    rows are counted before the join, so no payment is copied.
    """
    per_day = day_risk.groupBy("payment_processor", "date").agg(
        F.count(F.lit(1)).cast("int").alias("_risk_rows"), F.max(F.coalesce("risk_rank", F.lit(1))).alias("risk_rank")
    )
    return classified.join(per_day, ["payment_processor", "date"], "left").withColumn(
        "times", F.coalesce("_risk_rows", F.lit(1))
    ).drop("_risk_rows")


def payment_activity(classified_with_risk: DataFrame, by_platform: bool = True) -> DataFrame:
    """Count, signed value and highest processor rank per day, user, (platform,) action."""
    keys = ["date", "binary_user_id"] + (["platform"] if by_platform else []) + ["action"]
    return classified_with_risk.groupBy(*keys).agg(
        F.sum("times").alias("action_count"),
        money(F.sum(F.coalesce("amount_usd", F.lit(0)) * F.col("times"))).alias("value"),
        F.max(F.coalesce("risk_rank", F.lit(1))).alias("action_suspiciency"),
    )


def cash_totals(payments: DataFrame, by: list[str], start: str, end: str | None = None) -> DataFrame:
    """Client deposit and withdrawal sums and counts (withdrawals made positive) per ``by``."""
    cat = F.col("category")
    cond = cat.isin(CLIENT_DEPOSIT, CLIENT_WITHDRAWAL) & since(F.col("transaction_time"), start)
    if end:
        cond &= before(F.col("transaction_time"), end)
    src = payments.where(cond).withColumn("date", utc_date(F.col("transaction_time")))
    dep = cat == CLIENT_DEPOSIT
    wd = cat == CLIENT_WITHDRAWAL
    return src.groupBy(*by).agg(
        money(F.sum(F.when(dep, F.col("amount_usd")).otherwise(F.lit(0)))).alias("deposit_usd"),
        money(F.sum(F.when(wd, -F.col("amount_usd")).otherwise(F.lit(0)))).alias("withdrawal_usd"),
        F.count_if(dep).alias("deposit_count"),
        F.count_if(wd).alias("withdrawal_count"),
    )


# ---------------------------------------------------------------- card issuers


def issuer_popularity(cashier: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each issuer's share of its residence's card attempts (2 decimals) and the issuer risk.

    Attempts are counted per (login, issuer) before meeting the accounts, so the join sees
    one row per pair rather than every attempt; residence totals come from a second small
    aggregation instead of a window over residence.
    """
    per_login = (
        cashier.where(F.col("card_issuer").isNotNull())
        .groupBy("PIN", "card_issuer")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    acct = accounts.where(F.col("residence").isNotNull()).select(F.col("loginid").alias("PIN"), "residence")
    pairs = per_login.join(acct, "PIN", "inner").groupBy("residence", "card_issuer").agg(F.sum("n").cast("long").alias("cnt"))
    totals = pairs.groupBy("residence").agg(F.sum("cnt").alias("_total"))
    pop = ratio_rounded(F.col("cnt"), F.col("_total"), 2)
    return pairs.join(totals, "residence").select(
        "residence", "card_issuer", "cnt",
        pop.alias("card_issuer_popularity"),
        (F.lit(1.0) - pop).alias("card_issuer_risk"),
    )


def rarest_issuer(accounts: DataFrame, cashier: DataFrame, popularity: DataFrame) -> DataFrame:
    """Per user (NULL one row), the lowest popularity among issuers its logins used; 1 when none."""
    used = cashier.select(F.col("PIN").alias("loginid"), "card_issuer").distinct()
    login_issuers = accounts.select("loginid", "binary_user_id", "residence").join(used, "loginid", "left")
    pop = popularity.select("residence", "card_issuer", "card_issuer_popularity")
    rated = login_issuers.join(pop, ["residence", "card_issuer"], "left")
    return rated.groupBy("binary_user_id").agg(
        F.min(F.coalesce("card_issuer_popularity", F.lit(1.0))).alias("card_issuer_popularity")
    )


def residence_issuer_risk(popularity: DataFrame) -> DataFrame:
    """Per residence: number of issuers K and the highest issuer risk among them."""
    return popularity.groupBy("residence").agg(
        F.count(F.lit(1)).alias("issuers"), F.max("card_issuer_risk").alias("card_issuer_risk")
    )


def _approx_top(column: str):
    return F.expr(f"approx_top_k({column}, 1)")[0]["item"]


def approx_major_values(classified: DataFrame) -> DataFrame:
    """Approximate most frequent currency and processor per day, user and action.

    Uses Spark's frequent-items sketch (``approx_top_k``), which merges partial sketches
    map-side, counts NULL as a value and keeps the error within a small share of rows.
    """
    return classified.groupBy("date", "binary_user_id", "action").agg(
        F.count(F.lit(1)).alias("rows"),
        _approx_top("currency_code").alias("major_currency"),
        _approx_top("payment_processor").alias("major_payment_processor"),
    )


def payment_check(category, amount, user):
    """First failed check of a payment row, NULL when it passes."""
    deposit = category.isin(*DEPOSIT_CATEGORIES)
    withdrawal = category.isin(*WITHDRAWAL_CATEGORIES)
    return (
        F.when(user.isNull(), F.lit("no_user"))
        .when(~F.coalesce(category.isin(*KNOWN_CATEGORIES), F.lit(False)), F.lit("bad_category"))
        .when(amount.isNull(), F.lit("no_amount"))
        .when((deposit & (amount < 0)) | (withdrawal & (amount > 0)), F.lit("bad_sign"))
    )


def validate_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payments into clean rows and quarantined rows with the first failed check.

    Rows sharing a payment id are copies, so they fail or pass together and collapse to one on
    their side.  Each payment is shuffled for one of the two sides only.
    """
    checked = payments.withColumn("reason", payment_check(F.col("category"), F.col("amount_usd"), F.col("binary_user_id")))
    clean = checked.where(F.col("reason").isNull()).select(*payments.columns)
    return clean.dropDuplicates(["payment_id"]), checked.where(F.col("reason").isNotNull()).dropDuplicates(["payment_id"])
