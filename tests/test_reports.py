"""Candidates, alerts and score reports against brute force and laws."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from riskfeatures.operators import candidates, monitoring, score_report, signup
from riskfeatures.plans import catalog, features
from riskfeatures.sources.tables import Tables

from tests.helpers import d, m, table


def test_candidates_of_a_few_users(spark):
    # Made-up users: 1 is flagged; 2 shares an email with 1 and 9; 3 uses six cards; 4 suddenly trades big.
    emails = [(1, "A@x.example"), (9, "b@x.example"), (9, "a@x.example "), (2, " a@X.example"), (2, "b@x.example"), (3, ""), (4, None), (5, "b@x.example"), (None, "a@x.example")]
    accounts = table(spark, "accounts", [{"loginid": f"CR{n}", "binary_user_id": u, "email": e} for n, (u, e) in enumerate(emails)])
    cashier = table(spark, "cashier", [{"PIN": "CR5", "card_issuer": str(i)} for i in range(6)] * 2 + [{"PIN": "CR6", "card_issuer": str(i)} for i in range(5)])
    turnover = {4: [10, 20, 20, 1, 5, 101, 600, 3000], 5: [1, 1, 1, 1, 100], 1: [1] * 5 + [99]}
    rows = [{"binary_user_id": u, "sell_txn_date": d(f"2022-01-{day:02}"), "sum_buy_price_usd": m(x)} for u, xs in turnover.items() for day, x in enumerate(xs, 1)]
    flagged = spark.createDataFrame([(1,), (9,), (None,)], "binary_user_id long")
    got = candidates.watchlist_candidates(flagged, accounts, cashier, table(spark, "bo_pnl", rows))
    assert {tuple(r) for r in got.collect()} == {(2, "shared_email", 2), (5, "shared_email", 1), (3, "many_cards", 6), (4, "sudden_big_trades", 2)}
    assert {tuple(r) for r in candidates.review_list(got).collect()} == {("candidates for review", str(u)) for u in (2, 3, 4, 5)}


def test_score_report_against_all_pairs(spark):
    rng = random.Random(4)
    users = [(u, int(rng.random() < 0.3)) for u in range(157)]
    scores = {name: {u: round(rng.random(), digits) for u, _ in users} for name, digits in [("fine", 9), ("coarse", 1), ("flat", 0)]}
    frames = {name: spark.createDataFrame(list(s.items()), "binary_user_id long, score double") for name, s in scores.items()}
    labels = spark.createDataFrame([*users, (999, 1), (None, 1)], "binary_user_id long, label long")
    for row in score_report.score_report(frames, labels).collect():
        s = scores[row.model]
        pos, neg = [s[u] for u, y in users if y], [s[u] for u, y in users if not y]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        top = sorted(users, key=lambda uy: (-s[uy[0]], uy[0]))[:16]
        assert (row.users, row.flagged) == (157, len(pos))
        assert abs(row.auc - wins / len(pos) / len(neg)) < 1e-12 and abs(row.top_recall - sum(y for _, y in top) / len(pos)) < 1e-12
    empty = score_report.score_report(frames, labels.limit(0)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, None, None)} and len(empty) == 3


def test_tables_of_all_users_are_never_broadcast(spark, sf001):
    t = Tables(spark, sf001)
    scores = {name: t.profiles.select("binary_user_id", F.rand(1).alias("score")) for name in ("a", "b")}
    labels = features.label_rows(t, filter_positives=True)
    for rows, join in [
        (labels, r"BroadcastHashJoin \[binary_user_id#.*LeftSemi"),
        (features.totals(t), r"BroadcastHashJoin \[login#"),
        (score_report.score_report(scores, labels), r"BroadcastHashJoin \[binary_user_id#.*Inner"),
    ]:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and not re.search(join, plan)


def test_scores_rank_held_out_users(spark, sf001):
    """Every fitted score ranks held-out flagged users above others more often than not."""
    report = {r.model: r for r in catalog.score_model_report(spark, sf001).collect()}
    assert set(report) == {"profile_score_model", "activity_score_model", "fraud_score_model", "sequence_score_model"}
    assert len({(r.users, r.flagged) for r in report.values()}) == 1
    assert all(r.auc is None or r.auc > 0.5 for r in report.values())


def test_alerts_hold_every_signal(spark, sf001):
    t = Tables(spark, sf001)
    rows = catalog.compliance_alerts(spark, sf001)
    assert rows.groupBy("date", "binary_user_id").count().where("count > 1").count() == 0
    outsized = monitoring.outsized_deposits(t.payments).where("date >= '2022-01-01'").select("date", "binary_user_id")
    winners = features.top_results(t).where("side = 'winner' AND pnl_usd > 0").select("date", "binary_user_id")
    for signal, users in {"outsized_deposit": outsized, "top_winner": winners}.items():
        found = rows.where(F.col("alerts").contains(signal)).select("date", "binary_user_id")
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, users.collect()))
    flagged = {r[0] for r in features.flagged(t).collect()}
    assert all(r.is_flagged == (r.binary_user_id in flagged) for r in rows.collect())


def test_demo_flag_beside_the_signup_features(spark, odd):
    t = Tables(spark, odd)
    got = signup.signup_features_demo(t.profiles, t.accounts, t.mt5_accounts, t.login_trades)
    plain = signup.signup_features(t.profiles, t.accounts, t.mt5_accounts)
    assert Counter(map(tuple, got.drop("has_vr_trade").collect())) == Counter(map(tuple, plain.collect()))
    traded = {r.loginid for r in t.login_trades.collect()}
    users = {r.binary_user_id for r in t.accounts.collect() if r.loginid.startswith("VRTC") and r.loginid in traded}
    assert {r.binary_user_id for r in got.where("has_vr_trade = 1").collect()} == users & {r.binary_user_id for r in t.profiles.collect()}
