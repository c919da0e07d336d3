"""The streaming jobs.

Each job reads an input table as a stream with its declared schema, keeps its state in
the query checkpoint under the shared folder, and maintains a result table.  Run with
``availableNow`` they process everything present and stop; scheduled again they pick up
only new files.  No watermark is set: the results must count late rows whatever their
delay, so the state keeps every key (use the RocksDB state store on large clusters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeatures.functions.numeric import money
from riskfeatures.functions.processors import processor_family, processor_name
from riskfeatures.functions.timeutil import utc_date
from riskfeatures.operators.common import null_side, since
from riskfeatures.operators.flows import START
from riskfeatures.sources.sinks import stage_path, state_key
from riskfeatures.streaming.sinks import KeyedTable, complete_epochs, maintain, read_stream, run_batches

STATE_VERSION = 1  # raise when the state or the stored form of a result changes
CLIENT_DEPOSIT = "Client Deposit"
CLIENT_WITHDRAWAL = "Client Withdrawal"


def _paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    key = state_key(STATE_VERSION, data_dir)
    return stage_path(spark, job, key, "table"), stage_path(spark, job, key, "_checkpoint")


def daily_cash_totals(payments_stream: DataFrame) -> DataFrame:
    """Client deposit and withdrawal totals per user and UTC day, each payment id counted once."""
    rows = payments_stream.where(F.col("category").isin(CLIENT_DEPOSIT, CLIENT_WITHDRAWAL)).dropDuplicates(["payment_id"])
    dep = F.col("category") == CLIENT_DEPOSIT
    wd = F.col("category") == CLIENT_WITHDRAWAL
    return rows.groupBy("binary_user_id", utc_date(F.col("transaction_time")).alias("date")).agg(
        money(F.coalesce(F.sum(F.when(dep, F.col("amount_usd"))), F.lit(0))).alias("deposit_usd"),
        money(F.coalesce(-F.sum(F.when(wd, F.col("amount_usd"))), F.lit(0))).alias("withdrawal_usd"),
        F.count_if(dep).alias("deposit_count"),
        F.count_if(wd).alias("withdrawal_count"),
    )


def stream_daily_cash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_daily_cash_totals", data_dir)
    totals = daily_cash_totals(read_stream(spark, data_dir, "payments"))
    return maintain(totals, KeyedTable(table, ["binary_user_id", "date"]), ckpt, "daily_cash_totals")


def processor_daily_counts(cashier_stream: DataFrame, start: str = "2022-01-01") -> DataFrame:
    return (
        cashier_stream.where(F.col("transaction_date") >= F.to_date(F.lit(start)))
        .groupBy(
            F.col("transaction_date").alias("date"),
            processor_family(F.col("pp")).alias("payment_processor_group"),
            processor_name(F.col("pp")).alias("payment_processor"),
        )
        .agg(
            F.count_if(F.coalesce(F.col("Approved") == "Y", F.lit(False))).alias("approved_count"),
            F.count("TraceID").alias("all_count"),
        )
    )


def stream_processor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream_processor_daily", data_dir)
    counts = processor_daily_counts(read_stream(spark, data_dir, "cashier"))
    return maintain(counts, KeyedTable(table, ["date", "payment_processor_group", "payment_processor"]), ckpt, "processor_daily")


def flow_pairs(transfers: DataFrame, start: str = START) -> DataFrame:
    """Per user, side and counterparty: amount and orders of some transfers."""
    ends = {"in": ("to_binary_user_id", "from_binary_user_id"), "out": ("from_binary_user_id", "to_binary_user_id")}
    sides = [
        F.struct(F.col(user).alias("binary_user_id"), F.lit(side).alias("side"), F.col(peer).alias("peer"), "amount_usd", "order_id")
        for side, (user, peer) in ends.items()
    ]
    edges = transfers.where(since(F.col("transaction_time"), start)).select(F.explode(F.array(*sides)).alias("e")).select("e.*")
    return edges.groupBy("binary_user_id", "side", "peer").agg(
        money(F.sum("amount_usd")).alias("amount_usd"), F.count("order_id").alias("order_count")
    )


FLOW_KEYS = ["binary_user_id", "null_side"]  # the missing sender and the missing receiver are two rows
FLOW_MEASURES = [
    "amount_usd_in", "order_count_in", "distinct_sender_count", "amount_usd_out", "order_count_out", "distinct_receiver_count",
]


def flow_changes(pairs: DataFrame) -> DataFrame:
    """What some pairs add to each user's row; only counterparties marked ``is_new`` add to their number."""
    measures = []
    for side, peers in (("in", "distinct_sender_count"), ("out", "distinct_receiver_count")):
        on = F.col("side") == side
        measures += [
            money(F.sum(F.when(on, F.col("amount_usd")))).alias(f"amount_usd_{side}"),
            F.sum(F.when(on, F.col("order_count"))).alias(f"order_count_{side}"),
            F.sum(F.when(on, F.col("is_new").cast("long"))).alias(peers),
        ]
    return pairs.groupBy("binary_user_id", null_side(F.col("binary_user_id"), F.col("side")).alias("null_side")).agg(*measures)


class FlowTable:
    """Keeps one row per user up to date with every batch of transfers.

    Each batch adds to the rows of the users in it.  Which counterparties a user had before is
    looked up in the links that earlier batches stored, each link once.
    """

    def __init__(self, path: str):
        self.users, self.links = KeyedTable(f"{path}/users", FLOW_KEYS), f"{path}/links"

    def add(self, transfers: DataFrame, epoch: int) -> None:
        """Merge one batch; a replayed batch starts from what stood before it, and so changes nothing."""
        spark = transfers.sparkSession
        pairs = flow_pairs(transfers)
        earlier = [f"{self.links}/epoch={n}" for n in complete_epochs(spark, self.links) if n < epoch]
        known = F.lit(False)
        if earlier:
            links = spark.read.parquet(*earlier).where("is_new").select(
                F.col("binary_user_id").alias("_user"), F.col("side").alias("_side"), F.col("peer").alias("_peer"), F.lit(True).alias("_known")
            )
            same = F.col("binary_user_id").eqNullSafe(F.col("_user")) & (F.col("side") == F.col("_side")) & (F.col("peer") == F.col("_peer"))
            pairs, known = pairs.join(links, same, "left"), F.coalesce("_known", F.lit(False))
        marked = pairs.select("binary_user_id", "side", "peer", "amount_usd", "order_count", (F.col("peer").isNotNull() & ~known).alias("is_new"))
        marked.write.mode("overwrite").parquet(f"{self.links}/epoch={epoch}")

        changes = flow_changes(spark.read.parquet(f"{self.links}/epoch={epoch}"))
        current = self.users.read(spark, before=epoch)
        if current is not None:
            named = changes.select(*[F.col(k).alias(f"_{k}") for k in FLOW_KEYS])
            touched = current.join(named, F.expr(" AND ".join(f"{k} <=> _{k}" for k in FLOW_KEYS)), "left_semi")
            sums = [(money(F.sum(m)) if m.startswith("amount") else F.sum(m)).alias(m) for m in FLOW_MEASURES]
            changes = touched.unionByName(changes).groupBy(*FLOW_KEYS).agg(*sums)
        self.users.write(changes, epoch)


def stream_p2p_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    path, ckpt = _paths(spark, "stream_p2p_flow", data_dir)
    table = FlowTable(path)
    run_batches(read_stream(spark, data_dir, "transfers"), table.add, ckpt, "p2p_flow", mode="append")
    table.users.compact(spark)
    return table.users.read(spark).select("binary_user_id", *FLOW_MEASURES)


def watchlist_matches(payments_stream: DataFrame, flagged: DataFrame) -> DataFrame:
    """Payments of flagged users, each payment id once (stream-static join, then dedup)."""
    users = flagged.where(F.col("binary_user_id").isNotNull()).select("binary_user_id").distinct()
    hits = payments_stream.join(users, "binary_user_id", "inner").dropDuplicates(["payment_id"])
    return hits.select("payment_id", "binary_user_id", "transaction_time", "category", "amount_usd")


def stream_watchlist_matches(spark: SparkSession, data_dir: str, flagged: DataFrame) -> DataFrame:
    table, ckpt = _paths(spark, "stream_watchlist_matches", data_dir)
    q = (
        watchlist_matches(read_stream(spark, data_dir, "payments"), flagged)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", ckpt)
        .queryName("watchlist_matches")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(table)
