"""Readers: declared schemas are enforced and exported watch lists are read by position."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskfeatures.operators import flows
from riskfeatures.plans import saved
from riskfeatures.sources import load_exports, read_table
from riskfeatures.sources.tables import Tables


def test_schema_mismatch_stops_the_read(spark):
    folder = tempfile.mkdtemp(prefix="riskfeatures-schema-")
    spark.range(3).select(F.col("id").cast("string").alias("payment_id")).write.parquet(f"{folder}/payments.parquet")
    with pytest.raises(ValueError, match="does not match its declared schema"):
        read_table(spark, folder, "payments")


def test_exported_lists_are_imported_and_broken_ones_reported(spark):
    folder = tempfile.mkdtemp(prefix="riskfeatures-lists-")
    # Made-up exports: their own header names, quoted cells over two lines, commas without quotes, a list without rows.
    texts = {"charge/backs": 'Login IDs\nCR1\n"CR2, ""CR3""\nCR2"\nCR1\n', "bonus abuse": "who?\nCR4, a@x.example\n", "empty": "header\n"}
    exports = {}
    for number, (name, text) in enumerate(texts.items()):
        exports[name] = os.path.join(folder, f"{number}.csv")
        with open(exports[name], "w") as f:
            f.write(text)
    spark.createDataFrame([("CR1 x",)], "Logins string").write.parquet(f"{folder}/stored.parquet")
    exports |= {"stored": f"{folder}/stored.parquet", "missing": f"{folder}/none.csv", "broken": f"{folder}/broken.parquet"}
    with open(exports["broken"], "w") as f:
        f.write("not a table")
    expected = {("charge/backs", "CR1", 2), ("charge/backs", "CR2", 1), ("charge/backs", '"CR3"', 1), ("bonus abuse", "CR4", 1),
                ("bonus abuse", "a@x.example", 1), ("stored", "CR1", 1), ("stored", "x", 1)}
    for _ in range(2):  # a rerun replaces the tables
        tokens, report = saved.watchlist_import(spark, exports, f"{folder}/tables")
        assert {tuple(r) for r in tokens.collect()} == expected and tokens.count() == len(expected)
        assert {r.list_name: r.error is None for r in report.collect()} == {name: name not in ("missing", "broken") for name in exports}
    assert load_exports(spark, {})[0].count() == 0


def test_edge_totals_match_the_flow_sides(spark, sf001):
    t = Tables(spark, sf001).transfers
    inflow = flows.edge_totals(t, "to_binary_user_id", "from_binary_user_id").where(F.col("binary_user_id").isNotNull())
    flow = flows.p2p_flow(t, ordered=False).where(F.col("amount_usd_in").isNotNull() | F.col("order_count_in").isNotNull())
    a = {(r.binary_user_id, r.amount_usd, r.order_count, r.peer_count) for r in inflow.collect()}
    b = {(r.binary_user_id, r.amount_usd_in, r.order_count_in, r.distinct_sender_count) for r in flow.where(F.col("binary_user_id").isNotNull()).collect()}
    assert a == b


def test_sizing_scales_shuffle_partitions_with_input():
    from riskfeatures.session import sizing_conf

    big = sizing_conf(100 * 1024**4, 8000)
    small = sizing_conf(50 * 1024**2, 8)
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)


def test_shared_dimensions_follow_input_changes(spark, sf0001):
    from riskfeatures.plans import features

    folder = tempfile.mkdtemp(prefix="riskfeatures-shared-")
    spark.read.parquet(f"{sf0001}/bo_pnl.parquet").write.parquet(f"{folder}/bo_pnl.parquet/part=0")
    first = features.win_rate(Tables(spark, folder))
    assert features.win_rate(Tables(spark, folder)) is first
    rows = first.count()
    later_rows = spark.read.parquet(f"{sf0001}/bo_pnl.parquet").withColumn("display_name", F.concat(F.col("display_name"), F.lit(" new")))
    later_rows.write.parquet(f"{folder}/bo_pnl.parquet/part=1")
    second = features.win_rate(Tables(spark, folder))
    assert second is not first and second.count() > rows
