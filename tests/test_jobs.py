"""Jobs without a single fixed SQL answer: checked against brute force, round trips and laws."""

import contextlib
import io
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfeatures.operators import flows, models, monitoring, payments
from riskfeatures.operators import reference_sql
from riskfeatures.plans import catalog, features, saved, staged, summary_refresh
from riskfeatures.plans.staged import run_stages
from riskfeatures.sources.tables import Tables
from riskfeatures.streaming import jobs as streams

from tests.helpers import d, table
from tests.oracle import assert_same_rows


def _fresh_dir(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"riskfeatures-{prefix}-")


def test_stream_restart_neither_loses_nor_double_counts(spark, sf001):
    """Payments arrive in two batches of files, the second repeating some ids; totals match batch."""
    src = spark.read.parquet(f"{sf001}/payments.parquet")
    land = _fresh_dir("landing")
    first, second = src.where(F.col("payment_id") % 2 == 0), src.where(F.col("payment_id") % 2 == 1)
    first.write.parquet(f"{land}/payments.parquet/part=1")
    streams.stream_daily_cash_totals(spark, land)
    second.unionByName(first.limit(50)).write.parquet(f"{land}/payments.parquet/part=2")
    got = streams.stream_daily_cash_totals(spark, land)
    assert_same_rows(got, reference_sql("stream_daily_cash_totals"), sf001)


def test_streams_find_their_state_after_a_code_change(spark, sf0001, monkeypatch):
    before = streams._paths(spark, "job", sf0001)
    monkeypatch.setattr("riskfeatures.sources.sinks.CODE_FINGERPRINT", "changed")
    assert streams._paths(spark, "job", sf0001) == before


def test_user_flow_table_takes_batches_and_replays(spark, odd, monkeypatch):
    """Four batches, one of them replayed, with snapshots in between, give the rows of one batch job."""
    monkeypatch.setattr("riskfeatures.streaming.sinks.COMPACT_EVERY", 2)
    transfers = Tables(spark, odd).transfers
    table = streams.FlowTable(_fresh_dir("flow"))
    part = F.pmod(F.xxhash64("amount_usd", "transaction_time"), F.lit(4))
    for epoch in (0, 1, 1, 2, 3):
        table.add(transfers.where(part == epoch), epoch)
    got, expected = table.users.read(spark), flows.p2p_flow(transfers)
    assert Counter(map(tuple, got.select(expected.columns).collect())) == Counter(map(tuple, expected.collect()))


def test_stream_p2p_flow_equals_batch(spark, sf001):
    streamed, batch = catalog.stream_p2p_flow(spark, sf001), catalog.p2p_flow(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.select(batch.columns).exceptAll(batch).count() == 0


def test_summary_refresh_in_steps_equals_one_build(spark, sf001):
    t = Tables(spark, sf001)
    root = f"{_fresh_dir('refresh')}/summary"
    for end in ["2022-02-15", "2022-02-15", "2022-05-01", "2022-04-01", "2022-09-01"]:
        table_now = summary_refresh.refresh_daily_summary(spark, t, root, end=end)
    one = features.summary(t, end="2022-09-01")
    a = Counter(tuple(r) for r in table_now.collect())
    b = Counter(tuple(r) for r in one.collect())
    assert a == b
    manifest = summary_refresh.latest_manifest(spark, root)
    assert manifest["covered_end"] == "2022-09-01" and manifest["version"] == 3


def test_summary_refresh_merges_changed_days(spark, sf0001):
    """Late, corrected and removed rows in covered months give the same table as a full rebuild."""
    folder, root = _fresh_dir("late"), f"{_fresh_dir('late-summary')}/summary"
    inputs = {n: spark.read.parquet(f"{sf0001}/{n}.parquet").checkpoint() for n in summary_refresh.INPUTS}

    def refresh(end, **changed):
        for name, rows in (changed or inputs).items():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        t = Tables(spark, folder)
        got = summary_refresh.refresh_daily_summary(spark, t, root, end=end)
        covered = summary_refresh.latest_manifest(spark, root)["covered_end"]
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, features.summary(t, end=covered).collect()))
        return summary_refresh.latest_manifest(spark, root)["version"]

    assert refresh("2022-06-10") == 1
    bo, pay, fx = inputs["bo_pnl"], inputs["payments"], inputs["fx_rates"]
    late = bo.where("sell_txn_date = '2022-02-10'").limit(2).unionByName(bo.limit(1).withColumn("sell_txn_date", F.lit(d("2022-01-03"))).withColumn("binary_user_id", F.lit(1).cast("long")))
    assert refresh("2022-06-10", bo_pnl=bo.unionByName(late)) == 2
    busiest = pay.where("binary_user_id IS NOT NULL").groupBy("binary_user_id").count().orderBy(F.desc("count")).first()[0]
    without = pay.where(f"NOT (binary_user_id <=> {busiest} AND transaction_time >= '2022-03-01' AND transaction_time < '2022-04-01')")
    assert refresh("2022-08-01", payments=without) == 3
    assert refresh("2022-08-01", fx_rates=fx.where("rate_date != '2022-04-05'")) == 4
    t = Tables(spark, folder)
    summary_refresh.refresh_daily_summary(spark, t, root, end="2022-07-15")
    assert summary_refresh.latest_manifest(spark, root)["version"] == 4


def test_stage_runner_resumes_after_a_stop(spark):
    calls = []

    def make(n):
        def build(saved_tables):
            calls.append(n)
            return spark.range(n)
        return build

    def boom(saved_tables):
        raise RuntimeError("stopped")

    stages = [("a", make(3), None), ("b", make(4), None), ("c", boom, None)]
    with pytest.raises(RuntimeError):
        run_stages(spark, "resume_test", "k1", stages)
    stages[2] = ("c", make(5), None)
    tables, report = run_stages(spark, "resume_test", "k1", stages)
    assert calls == [3, 4, 5]
    assert {r.table_name: r.rows for r in report.collect()} == {"a": 3, "b": 4, "c": 5}


def test_payments_validated_accounts_for_every_id(spark, odd):
    clean, quarantine = saved.payments_validated(spark, odd)
    ids = spark.read.parquet(f"{odd}/payments.parquet").select("payment_id").distinct().count()
    assert clean.count() + quarantine.count() == ids
    assert clean.select("payment_id").distinct().count() == clean.count()
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"no_user", "bad_category", "no_amount", "bad_sign"}


def test_approx_major_values_within_error(spark, sf001):
    got = catalog.approx_major_values(spark, sf001)
    classified = payments.classify_payments(Tables(spark, sf001).payments)
    keys = ["date", "binary_user_id", "action"]
    for col, out in [("currency_code", "major_currency"), ("payment_processor", "major_payment_processor")]:
        counts = classified.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy(*keys).agg(F.max("n").alias("best"), F.sum("n").alias("rows"))
        picked = got.select(*keys, F.col(out).alias(col))
        chosen = picked.join(counts, [picked[k].eqNullSafe(counts[k]) for k in keys + [col]], "left").select(
            *[picked[k] for k in keys], F.coalesce(counts["n"], F.lit(0)).alias("n")
        )
        bad = chosen.join(best, [chosen[k].eqNullSafe(best[k]) for k in keys]).where(F.col("n") < F.col("best") - F.col("rows") * 0.01)
        assert bad.count() == 0


def test_metric_forecast_matches_least_squares(spark, sf001):
    daily = monitoring.company_daily_metrics(*[getattr(Tables(spark, sf001), n) for n in ["trades", "bo_pnl", "mt5_deals", "payments", "transfers"]])
    fc = monitoring.metric_forecast(daily, lookback=28, metrics=["deposit_count"]).where(F.col("actual").isNotNull())
    rows = {r.date: r for r in fc.collect()}
    series = {r.date: float(r.deposit_count) for r in daily.select("date", "deposit_count").collect()}
    day = sorted(series)[60]
    xs = [k.toordinal() for k in series if 0 < (day - k).days <= 28]
    ys = [series[k] for k in series if 0 < (day - k).days <= 28]
    slope, intercept = np.polyfit(xs, ys, 1)
    expected = intercept + slope * day.toordinal()
    assert abs(rows[day].forecast - expected) < 1e-6 * max(1.0, abs(expected))
    future = monitoring.metric_forecast(daily, metrics=["deposit_count"]).where(F.col("actual").isNull())
    assert future.count() == 7


def test_score_model_form_and_reuse(spark, sf0001):
    first = catalog.profile_score_model(spark, sf0001)
    rows = first.collect()
    profiles = spark.read.parquet(f"{sf0001}/profiles.parquet")
    assert len(rows) == profiles.count() and all(0.0 <= r.score <= 1.0 for r in rows)
    again = catalog.profile_score_model(spark, sf0001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_training_tasks_follow_the_rows_not_the_shuffle_setting(spark, tmp_path):
    """Every training step reports to the driver once per task, so a few labelled users must not be spread over many."""
    users = spark.range(2_000).withColumnRenamed("id", "binary_user_id")
    feats = users.select("binary_user_id", F.rand(1).alias("f_a"), (F.col("binary_user_id") % 7).cast("double").alias("f_b")).repartition("binary_user_id")
    labelled = users.select("binary_user_id", (F.col("binary_user_id") % 3 == 0).cast("long").alias("label"))
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    context.setJobGroup("training", "fit a score")
    try:
        models.fit_or_load(spark, feats, labelled, str(tmp_path / "model"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = {stage for job in tracker.getJobIdsForGroup("training") for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info and info.name.startswith("treeAggregate")]
    assert tasks and max(tasks) == 1


def test_laws_of_flow_labels_and_shares(spark, sf001):
    flow = catalog.p2p_flow(spark, sf001).agg(F.sum("amount_usd_in"), F.sum("amount_usd_out"), F.sum("order_count_in"), F.sum("order_count_out")).first()
    assert flow[0] == flow[1] and flow[2] == flow[3]
    lab = catalog.label_sample(spark, sf001)
    assert lab.groupBy("binary_user_id").count().where("count > 1").count() == 0
    shares = catalog.domain_popularity(spark, sf001).groupBy("residence").agg(F.sum("domain_popularity").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 0.0001 * 50).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = sorted(map(tuple, catalog.label_sample(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, catalog.label_sample(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_top_results_are_cut_before_they_are_moved(spark):
    """After the sum per user-day only the first rows of each day move: one shuffle for the sums, one for the ranks."""
    days = spark.range(1_000).select(F.lit(d("2022-03-01")).alias("date"), F.col("id").alias("binary_user_id"), (F.col("id") % 500).cast("decimal(38,4)").alias("pnl"))
    top = monitoring.top_winners_losers(days.withColumnRenamed("pnl", "bo_pnl_usd"), days.withColumnRenamed("pnl", "mt5_pnl_usd").limit(0), k=3)
    assert sorted((r.side, r.rank, r.binary_user_id) for r in top.collect()) == [
        ("loser", 1, 0), ("loser", 2, 500), ("loser", 3, 1), ("winner", 1, 499), ("winner", 2, 999), ("winner", 3, 498)
    ]
    ranked = monitoring.top_winners_losers(days.withColumnRenamed("pnl", "bo_pnl_usd"), days.withColumnRenamed("pnl", "mt5_pnl_usd"), k=3)
    assert _plan(ranked).count("Arguments: hashpartitioning") == 2


def test_options_results_are_summed_once_before_ranking(spark, sf0001):
    """Per user-day a task holds one table of sums, not one per source and another for both."""
    steps = re.findall(r"^\(\d+\) HashAggregate", _plan(catalog.top_winners_losers(spark, sf0001)), re.MULTILINE)
    assert len(steps) == 6  # deals per login-day, deals per user-day and all results, each before and after a shuffle


def test_daily_table_reads_payments_once(spark, sf0001):
    assert len(re.findall(r"Location: .*/payments\.parquet", _plan(catalog.activity_daily(spark, sf0001)))) == 1


def test_plans_push_filters_and_stay_in_the_jvm(spark, sf001):
    plan = _plan(catalog.payment_activity(spark, sf001))
    assert "GreaterThanOrEqual(transaction_time" in plan and "In(category" in plan
    assert "ReadSchema: struct<binary_user_id:bigint,transaction_time:timestamp,category:string,amount_usd:decimal(18,4),payment_processor:string,source_id:bigint>" in plan
    for name in ["company_daily_metrics", "outsized_deposits", "group_deposits", "top_cash_movers", "cash_cycling"]:
        scans = [line for line in _plan(getattr(catalog, name)(spark, sf001)).splitlines() if "PushedFilters" in line and "category" in line]
        assert scans, name
    for name in ["activity_daily", "user_daily_summary", "transfer_rings", "top_cash_movers", "multi_hop_money_flow"]:
        p = _plan(getattr(catalog, name)(spark, sf001))
        for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
            assert bad not in p, (name, bad)


def test_days_are_utc_whatever_the_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        for name in ["p2p_pair_totals", "company_daily_metrics"]:
            assert_same_rows(getattr(catalog, name)(spark, sf001), reference_sql(name), sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daily_payment_totals_equal_narrow_totals(spark, sf001):
    narrow = catalog.activity_narrow(spark, sf001).groupBy("action").agg(F.sum("value").alias("v"), F.sum("action_count").alias("n"))
    got = {r.action: (r.v, r.n) for r in narrow.collect()}
    daily = catalog.activity_daily(spark, sf001).agg(
        F.sum("deposit_value"), F.sum("withdrawal_value"), F.sum("deposit_count"), F.sum("withdrawal_count"), F.sum("trade_pnl")
    ).first()
    assert daily[0] == got["deposit"][0] and daily[1] == -got["withdrawal"][0]
    assert daily[2] == got["deposit"][1] and daily[3] == got["withdrawal"][1]
    assert daily[4] == got["trade"][0]


def test_feature_build_partitions_dated_tables_and_reruns_stably(spark, sf0001):
    tables, report = saved.feature_tables_build(spark, sf0001)
    counts = {r.table_name: r.rows for r in report.collect()}
    assert set(counts) == {"signup_features", "training_dataset", "activity_narrow", "activity_daily", "activity_wide",
                           "activity_totals", "user_daily_summary"}
    assert counts["activity_daily"] == catalog.activity_daily(spark, sf0001).count()
    assert counts["user_daily_summary"] == catalog.user_daily_summary(spark, sf0001).count()
    assert "month" in tables["activity_narrow"].columns and "month" not in tables["signup_features"].columns
    months = {r.month for r in tables["user_daily_summary"].select("month").distinct().collect()}
    assert all(m.day == 1 for m in months)
    for name in ("activity_narrow", "activity_daily", "activity_wide", "training_dataset"):
        direct = getattr(catalog, name)(spark, sf0001)
        built = tables[name].select(*direct.columns)
        assert built.exceptAll(direct).isEmpty() and direct.exceptAll(built).isEmpty(), name
    _, again = saved.feature_tables_build(spark, sf0001)
    assert {r.table_name: r.rows for r in again.collect()} == counts


def test_daily_and_wide_tables_share_their_user_days(spark, sf0001, monkeypatch):
    """Trades and payments meet once per user-day; the daily table only lays them out, without a shuffle of its own."""
    plans, write = {}, staged.write_table

    def watched(df, path, *args):
        plans[path.rsplit("/", 1)[-1]] = _plan(df)
        write(df, path, *args)

    monkeypatch.setattr(staged, "write_table", watched)
    saved.feature_tables_build(spark, sf0001, as_of="2022-08-30", resume=False)
    assert "Exchange" in plans["user_days"] and "Exchange" not in plans["activity_daily"]
    assert "Aggregate" not in plans["activity_daily"] and "/trades.parquet" not in plans["activity_wide"]


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys):
    from riskfeatures.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "activity_daily" in listed and "p2p_flow" in listed
    out = f"{_fresh_dir('cli')}/p2p"
    assert main(["p2p_flow", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == catalog.p2p_flow(spark, sf0001).count()
