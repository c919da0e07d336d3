"""Declared schemas of the input tables and a reader that enforces them.

Money is ``decimal(18,4)`` and rates ``decimal(18,8)`` so sums stay exact; timestamps are
UTC instants.  Every column is nullable: the tables promise little beyond a few keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 8)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "profiles": _schema(
        ("binary_user_id", T.LongType()),
        ("residence", T.StringType()),
        ("gender", T.StringType()),
        ("email", T.StringType()),
        ("aff_status", T.StringType()),
        ("email_verified", T.BooleanType()),
        ("has_social_signup", T.BooleanType()),
        ("isUser", _schema(("PA", T.BooleanType()), ("Affiliate", T.BooleanType()))),
        (
            "user_date",
            _schema(
                ("joined", T.DateType()),
                ("first_trade", T.DateType()),
                ("first_deposit", T.DateType()),
                ("first_withdrawal", T.DateType()),
                ("last_withdrawal", T.DateType()),
            ),
        ),
    ),
    "accounts": _schema(
        ("loginid", T.StringType()),
        ("binary_user_id", T.LongType()),
        ("email", T.StringType()),
        ("residence", T.StringType()),
        ("currency_code", T.StringType()),
        ("date_joined", T.DateType()),
        ("date_of_birth", T.DateType()),
    ),
    "mt5_accounts": _schema(
        ("login", T.LongType()),
        ("binary_user_id", T.LongType()),
        ("registration_ts", T.TimestampType()),
        ("trading_group", T.StringType()),
        ("srvid", T.LongType()),
        ("currency", T.StringType()),
    ),
    "mt5_deals": _schema(
        ("login", T.LongType()),
        ("deal_date", T.DateType()),
        ("entry", T.StringType()),
        ("sum_profit", MONEY),
        ("sum_storage", MONEY),
        ("count_win_deals", T.LongType()),
        ("count_deals", T.LongType()),
    ),
    "fx_rates": _schema(
        ("rate_date", T.DateType()),
        ("source_currency", T.StringType()),
        ("target_currency", T.StringType()),
        ("rate", RATE),
    ),
    "bo_pnl": _schema(
        ("binary_user_id", T.LongType()),
        ("sell_txn_date", T.DateType()),
        ("year_month", T.DateType()),
        ("underlying_symbol", T.StringType()),
        ("display_name", T.StringType()),
        ("sum_buy_price_usd", MONEY),
        ("winning_turnover_usd", MONEY),
        ("sum_buy_price_usd_minus_sell_price_usd", MONEY),
        ("client_win_count", T.LongType()),
        ("total_contracts", T.LongType()),
    ),
    "trades": _schema(
        ("trade_date", T.DateType()),
        ("binary_user_id", T.LongType()),
        ("platform", T.StringType()),
        ("asset", T.StringType()),
        ("asset_type", T.StringType()),
        ("number_of_trades", T.LongType()),
        ("closed_pnl_usd", MONEY),
    ),
    "payments": _schema(
        ("payment_id", T.LongType()),
        ("binary_user_id", T.LongType()),
        ("transaction_time", T.TimestampType()),
        ("category", T.StringType()),
        ("amount_usd", MONEY),
        ("currency_code", T.StringType()),
        ("payment_processor", T.StringType()),
        ("source_id", T.LongType()),
    ),
    "cashier": _schema(
        ("transaction_date", T.DateType()),
        ("pp", T.StringType()),
        ("Approved", T.StringType()),
        ("TraceID", T.LongType()),
        ("PIN", T.StringType()),
        ("card_issuer", T.StringType()),
    ),
    "transfers": _schema(
        ("order_id", T.LongType()),
        ("from_binary_user_id", T.LongType()),
        ("to_binary_user_id", T.LongType()),
        ("amount_usd", MONEY),
        ("transaction_time", T.TimestampType()),
    ),
    "login_trades": _schema(
        ("loginid", T.StringType()),
        ("trade_date", T.DateType()),
        ("asset", T.StringType()),
        ("number_of_trades", T.LongType()),
        ("turnover_usd", MONEY),
    ),
    "account_status": _schema(("binary_user_id", T.LongType()), ("status_code", T.StringType())),
    "watchlists": _schema(("list_name", T.StringType()), ("loginid", T.StringType())),
    "processor_risk": _schema(
        ("payment_processor", T.StringType()),
        ("risk_rank", T.LongType()),
        ("level_rank", T.StringType()),
        ("date_risk_start", T.DateType()),
        ("date_risk_end", T.DateType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def validate_schema(name: str, found: T.StructType) -> None:
    """Stop when a stored table lacks a declared column or stores it with another type."""
    declared = SCHEMAS[name]
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif by_name[f.name] != f.dataType:
            problems.append(f"{f.name} is {by_name[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name} does not match its declared schema: " + "; ".join(problems))


_CHECKED: set[tuple[str, str, int, int]] = set()


def table_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Modification time, total bytes and file count of a stored table (file or folder).

    Two listings of an unchanged table give the same version; adding, removing or
    rewriting files changes it.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(p)
    summary = fs.getContentSummary(p)
    return int(status.getModificationTime()), int(summary.getLength()), int(summary.getFileCount())


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table as Parquet with its declared schema.

    With ``check`` the file footer is compared to the declared schema first (a metadata
    read, no data is scanned), so a drifted input stops the job instead of silently
    producing NULL columns.  A table version already checked in this process is not
    checked again.
    """
    path = table_path(data_dir, name)
    if check:
        key = (name, path, *table_version(spark, path))
        if key not in _CHECKED:
            validate_schema(name, spark.read.parquet(path).schema)
            _CHECKED.add(key)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass
class Tables:
    """Lazily loaded input tables of one data folder.

    ``tables.payments`` reads ``payments.parquet`` once and reuses the same DataFrame, so
    a job that uses a table twice shares one scan definition in its plan.
    """

    spark: SparkSession
    data_dir: str
    check: bool = True
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.check)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
