"""Peer-to-peer money flow: per-user inflow and outflow, pair totals, rings and chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeatures.functions.numeric import money
from riskfeatures.operators.common import null_side, since
from riskfeatures.operators.components import connected_components

START = "2022-01-01"


def _recent(transfers: DataFrame, start: str) -> DataFrame:
    return transfers.where(since(F.col("transaction_time"), start))


def edge_totals(transfers: DataFrame, node: str, peer: str, start: str = START) -> DataFrame:
    """One direction of the flow: per ``node`` the amount, non-NULL orders and distinct non-NULL peers."""
    return _recent(transfers, start).groupBy(F.col(node).alias("binary_user_id")).agg(
        money(F.sum("amount_usd")).alias("amount_usd"),
        F.count("order_id").alias("order_count"),
        F.count_distinct(peer).alias("peer_count"),
    )


def p2p_flow(transfers: DataFrame, start: str = START, ordered: bool = True) -> DataFrame:
    """Money received and sent per user since ``start``.

    Each transfer becomes two edge rows, one for its receiver ('in') and one for its
    sender ('out'), and a single aggregation builds both sides: one scan and one shuffle
    instead of two aggregations and a full outer join.  A NULL receiver and a NULL sender
    are different groups (the ``null_side`` key), exactly as two unmatched outer-join rows
    would be.  A side the user never had stays NULL, counts included.
    """
    t = _recent(transfers, start)
    edge = F.explode(
        F.array(
            F.struct(
                F.col("to_binary_user_id").alias("user"),
                F.lit("in").alias("side"),
                F.col("from_binary_user_id").alias("peer"),
                F.col("amount_usd").alias("amount"),
                F.col("order_id").alias("order_id"),
            ),
            F.struct(
                F.col("from_binary_user_id").alias("user"),
                F.lit("out").alias("side"),
                F.col("to_binary_user_id").alias("peer"),
                F.col("amount_usd").alias("amount"),
                F.col("order_id").alias("order_id"),
            ),
        )
    ).alias("e")
    edges = t.select(edge).select("e.*").withColumn("null_side", null_side(F.col("user"), F.col("side")))

    def side_aggs(side: str, peer_name: str) -> list:
        on = F.col("side") == side
        seen = F.max(on.cast("int")) == 1
        return [
            money(F.sum(F.when(on, F.col("amount")))).alias(f"amount_usd_{side}"),
            F.when(seen, F.count(F.when(on, F.col("order_id")))).alias(f"order_count_{side}"),
            F.when(seen, F.count_distinct(F.when(on, F.col("peer")))).alias(peer_name),
        ]

    out = edges.groupBy("user", "null_side").agg(
        *side_aggs("in", "distinct_sender_count"), *side_aggs("out", "distinct_receiver_count")
    )
    out = out.select(
        F.col("user").alias("binary_user_id"),
        "amount_usd_in",
        "order_count_in",
        "distinct_sender_count",
        "amount_usd_out",
        "order_count_out",
        "distinct_receiver_count",
    )
    return out.orderBy(F.desc_nulls_last("amount_usd_in")) if ordered else out


def p2p_pair_totals(transfers: DataFrame, start: str = START) -> DataFrame:
    """Transfers, amount and first and last time per (sender, receiver) pair; NULL ends are values."""
    return (
        _recent(transfers, start)
        .groupBy("from_binary_user_id", "to_binary_user_id")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            money(F.sum("amount_usd")).alias("amount_usd"),
            F.min("transaction_time").alias("first_time"),
            F.max("transaction_time").alias("last_time"),
        )
    )


def _linked(transfers: DataFrame, start: str) -> DataFrame:
    return _recent(transfers, start).where(
        F.col("from_binary_user_id").isNotNull() & F.col("to_binary_user_id").isNotNull()
    )


def transfer_rings(transfers: DataFrame, start: str = START) -> DataFrame:
    """Connected components of the transfer graph (direction ignored) with size and internal transfers."""
    t = _linked(transfers, start)
    edges = t.select(F.col("from_binary_user_id").alias("u"), F.col("to_binary_user_id").alias("v"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    sent = t.groupBy(F.col("from_binary_user_id").alias("node")).agg(F.count(F.lit(1)).alias("sent"))
    inside = sent.join(comp, "node").groupBy("component").agg(F.sum("sent").alias("component_transfers"))
    return comp.join(sizes, "component").join(inside, "component", "left").select(
        F.col("node").alias("binary_user_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("long"),
        F.coalesce("component_transfers", F.lit(0)).cast("long").alias("component_transfers"),
    )


WEEK_SECONDS = 7 * 24 * 3600


def multi_hop_money_flow(transfers: DataFrame, sources: DataFrame, start: str = START, max_hops: int = 3, max_gap_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Users reached from source users through chains of time-ordered transfers.

    A chain's next transfer leaves the previous receiver no earlier than the previous
    transfer and at most ``max_gap_seconds`` after it.

    Time is cut into steps of that gap, and of all arrivals of a source's money at a user only the first
    and the last of each step are kept.  A later transfer continues a chain exactly if it is
    no earlier than the first arrival of its own step, or within the gap after the last arrival of the
    step before.  So each transfer meets each source once, however often money arrived.
    """
    step = F.floor(F.unix_seconds("ts") / max_gap_seconds)
    t = _linked(transfers, start).select(
        F.col("from_binary_user_id").alias("node"), F.col("to_binary_user_id").alias("to"), F.col("transaction_time").alias("ts")
    ).withColumn("step", step)

    def arrivals(moves: DataFrame) -> DataFrame:
        return moves.groupBy("source_user", F.col("to").alias("node"), "step").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))

    src = sources.where(F.col("binary_user_id").isNotNull()).select(F.col("binary_user_id").alias("node")).distinct()
    arrived = arrivals(t.join(src, "node", "left_semi").withColumn("source_user", F.col("node")))
    reached = arrived.withColumn("hops", F.lit(1))
    gap = F.expr(f"INTERVAL {max_gap_seconds} SECONDS")
    never = F.lit(None).cast("timestamp")
    for hop in range(2, max_hops + 1):
        spans = F.array(
            F.struct("step", F.col("first").alias("opens"), never.alias("closes")),
            F.struct((F.col("step") + 1).alias("step"), never.alias("opens"), (F.col("last") + gap).alias("closes")),
        )
        open_spans = arrived.select("source_user", "node", F.explode(spans).alias("s")).groupBy("source_user", "node", "s.step").agg(
            F.min("s.opens").alias("opens"), F.max("s.closes").alias("closes")
        )
        onward = open_spans.join(t, ["node", "step"]).where((F.col("ts") >= F.col("opens")) | (F.col("ts") <= F.col("closes")))
        arrived = arrivals(onward)
        reached = reached.unionByName(arrived.withColumn("hops", F.lit(hop)))
    return reached.where(F.col("node") != F.col("source_user")).groupBy("source_user", F.col("node").alias("binary_user_id")).agg(
        F.min("hops").cast("int").alias("hops"), F.min("first").alias("earliest_arrival")
    )


def flagged_counterparties(transfers: DataFrame, flagged: DataFrame, start: str = START) -> DataFrame:
    """Per user, money exchanged with flagged users: amounts each way, transfers and flagged peers."""
    t = _linked(transfers, start).where(F.col("from_binary_user_id") != F.col("to_binary_user_id"))
    sides = t.select(
        F.explode(F.array(
            F.struct(F.col("to_binary_user_id").alias("user"), F.col("from_binary_user_id").alias("peer"), F.lit("from").alias("dir"), F.col("amount_usd").alias("amount")),
            F.struct(F.col("from_binary_user_id").alias("user"), F.col("to_binary_user_id").alias("peer"), F.lit("to").alias("dir"), F.col("amount_usd").alias("amount")),
        )).alias("e")
    ).select("e.*")
    flags = flagged.where(F.col("binary_user_id").isNotNull()).select(F.col("binary_user_id").alias("peer")).distinct()
    with_flagged = sides.join(flags, "peer", "left_semi")
    g = with_flagged.groupBy("user").agg(
        money(F.coalesce(F.sum(F.when(F.col("dir") == "from", F.col("amount"))), F.lit(0))).alias("amount_from_flagged"),
        money(F.coalesce(F.sum(F.when(F.col("dir") == "to", F.col("amount"))), F.lit(0))).alias("amount_to_flagged"),
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("peer").alias("flagged_peers"),
    )
    is_flagged = flags.select(F.col("peer").alias("user"), F.lit(True).alias("is_flagged"))
    return g.join(is_flagged, "user", "left").select(
        F.col("user").alias("binary_user_id"), F.coalesce("is_flagged", F.lit(False)).alias("is_flagged"),
        "amount_from_flagged", "amount_to_flagged", "transfers", "flagged_peers",
    )
