"""Hand-worked cases for the rules that are easy to get subtly wrong."""

from decimal import Decimal

from pyspark.sql import functions as F

from riskfeatures.functions.processors import processor_family, processor_name
from riskfeatures.operators import activity, labels, payments, signup, trading
from riskfeatures.operators.common import join_null_safe

from tests.helpers import d, m, table, ts


def test_tokens_split_on_commas_and_whitespace_only(spark):
    # Made-up watch-list cells, including a no-break space and a ';'-joined pair.
    cells = ["CR1, CR2", "CR2 a@x.example", None, "", "  ", "CR3;CR4", " CR5", "n/a", "CR6\tCR7\nCR8"]
    wl = table(spark, "watchlists", [{"list_name": "l", "loginid": c} for c in cells])
    got = {r.loginid for r in labels.watchlist_tokens(wl).collect()}
    assert got == {"CR1", "CR2", "a@x.example", "CR3;CR4", " CR5", "n/a", "CR6", "CR7", "CR8"}
    split = {r.loginid: r.tokens for r in labels.audit_token_split(wl).collect()}
    assert split[None] is None and split[""] == [] and split["  "] == []


def test_identifier_tests_are_exact_and_independent(spark):
    toks = spark.createDataFrame([(t,) for t in ["xCR1", "CR1;CR2", "cr1", "CR-1", "a@b", "01000001", "1234567", "123456789", "CR1@x"]], "loginid string")
    got = {r.loginid: (r.is_login, r.is_email, r.is_user_id) for r in labels.classify_identifiers(toks).collect()}
    assert got["xCR1"] == (True, False, False) and got["CR1;CR2"][0]
    assert not got["cr1"][0] and not got["CR-1"][0]
    assert got["01000001"] == (False, False, True) and got["1234567"][2] and not got["123456789"][2]
    assert got["CR1@x"] == (True, True, False)


def test_flagged_users_match_exactly(spark):
    accounts = table(spark, "accounts", [{"loginid": "CR1", "binary_user_id": 1000001, "email": "a@x.example"},
                                         {"loginid": "CR9", "binary_user_id": None}])
    profiles = table(spark, "profiles", [{"binary_user_id": 1000001}, {"binary_user_id": 1000002}])
    toks = spark.createDataFrame([("cr1",), ("xCR1",), ("01000001",), ("A@x.example",)], "loginid string")
    assert labels.flagged_users(toks, accounts, profiles).count() == 0
    toks2 = toks.union(spark.createDataFrame([("CR1",), ("1000001",), ("1000002",), ("CR9",)], "loginid string"))
    got = sorted((r.binary_user_id for r in labels.flagged_users(toks2, accounts, profiles).collect()), key=lambda x: (x is not None, x))
    assert got == [None, 1000001, 1000002]


def test_label_floor_optionally_applies_to_positives(spark):
    profiles = table(spark, "profiles", [
        {"binary_user_id": 1, "user_date": (d("2021-05-01"), None, None, None, None)},
        {"binary_user_id": 2, "user_date": (d("2021-06-01"), None, None, None, None)},
        {"binary_user_id": 3, "user_date": (d("2022-03-01"), None, None, None, None)},
    ])
    flagged = spark.createDataFrame([(1,)], "binary_user_id bigint")
    as_written = {(r.binary_user_id, r.label) for r in labels.label_sample(flagged, profiles, fraction=1.0).collect()}
    assert as_written == {(1, 1), (3, 0)}
    filtered = {(r.binary_user_id, r.label) for r in labels.label_sample(flagged, profiles, fraction=1.0, filter_positives=True).collect()}
    assert filtered == {(3, 0)}


def test_crypto_and_fiat_counts_as_written_and_counted(spark):
    acc = table(spark, "accounts", [{"loginid": f"CR{i}", "binary_user_id": 7, "currency_code": c} for i, c in enumerate(["USD", "BTC", None])])
    prof = table(spark, "profiles", [{"binary_user_id": 7}])
    mt5 = table(spark, "mt5_accounts", [])
    r = signup.signup_features(prof, acc, mt5).first()
    assert (r.count_real_bo_accounts, r.count_crypto_bo_accounts, r.count_fiat_bo_accounts) == (3, 3, 3)
    r = signup.signup_features(prof, acc, mt5, count_flags=True).first()
    assert (r.count_real_bo_accounts, r.count_crypto_bo_accounts, r.count_fiat_bo_accounts) == (3, 1, 1)


def test_domain_popularity_counts_domainless_users(spark):
    prof = table(spark, "profiles", [{"binary_user_id": i, "residence": "r", "email": e}
                                      for i, e in enumerate(["p@a.example", "q@a.example", "s@b.example", "no-at"])])
    got = {r.domain: r.domain_popularity for r in signup.domain_popularity(prof).collect()}
    assert got == {"a.example": 0.5, "b.example": 0.25, None: 0.25}


def test_trade_pnl_made_whole_per_row(spark):
    rows = [{"trade_date": d("2022-02-01"), "binary_user_id": 1, "platform": "bo", "asset": "A", "closed_pnl_usd": m(x)} for x in ["0.5", "0.5", "-1.4"]]
    rows.append({"trade_date": d("2022-02-01"), "binary_user_id": 1, "platform": "bo", "asset": "A", "closed_pnl_usd": None})
    trades = table(spark, "trades", rows)
    rates = spark.createDataFrame([], "asset string, date date, risk_factor double")
    r = trading.trade_activity(trades, rates).first()
    assert r.value == Decimal("1") and r.action_suspiciency == 0.0


def test_dominant_value_counts_null_and_breaks_ties(spark):
    from riskfeatures.functions.dominant import dominant_value

    df = spark.createDataFrame([(1, None), (1, None), (1, "USD"), (2, "EUR"), (2, "USD"), (3, "b"), (3, None)], "k int, v string")
    got = {r.k: r.major for r in dominant_value(df, ["k"], "v", "major").collect()}
    assert got == {1: None, 2: "EUR", 3: None}


def test_win_rate_frame_is_31_active_days(spark):
    rows = [{"binary_user_id": 1, "sell_txn_date": d("2022-01-01").fromordinal(d("2022-01-01").toordinal() + i), "year_month": d("2022-01-01"),
             "underlying_symbol": "S", "display_name": "A", "sum_buy_price_usd": m(1), "client_win_count": 1 if i == 0 else 0,
             "total_contracts": 1} for i in range(32)]
    got = {r.date: r.risk_factor for r in trading.asset_win_rate(table(spark, "bo_pnl", rows)).collect()}
    assert got[d("2022-01-31")] == 0.03 and got[d("2022-02-01")] == 0.0


def test_win_rate_gap_rows_versus_days(spark):
    base = {"binary_user_id": 1, "year_month": d("2022-01-01"), "underlying_symbol": "S", "display_name": "A", "sum_buy_price_usd": m(1), "total_contracts": 1}
    rows = [dict(base, sell_txn_date=d("2022-01-01"), client_win_count=1), dict(base, sell_txn_date=d("2022-06-01"), client_win_count=0)]
    bo = table(spark, "bo_pnl", rows)
    rows_frame = {r.date: r.risk_factor for r in trading.asset_win_rate(bo).collect()}
    days_frame = {r.date: r.risk_factor for r in trading.asset_win_rate(bo, frame="days").collect()}
    assert rows_frame[d("2022-06-01")] == 0.5 and days_frame[d("2022-06-01")] == 0.0


def test_ratio_rounds_half_away_from_zero(spark):
    from riskfeatures.functions.numeric import ratio_rounded

    r = spark.createDataFrame([(23, 40), (1, 0), (-23, 40)], "n long, d long").select(ratio_rounded(F.col("n"), F.col("d"), 2).alias("x")).collect()
    assert [x.x for x in r] == [0.58, None, -0.58]


def test_processor_family_and_name(spark):
    pps = ["Apexx via CardPay zapcard", "card-eu", "Alpha visa ", "Beta visa.", "Gamma visa\n", None, "cardpay x"]
    df = spark.createDataFrame([(p,) for p in pps], "pp string").select("pp", processor_family(F.col("pp")).alias("f"), processor_name(F.col("pp")).alias("n"))
    got = {r.pp: (r.f, r.n) for r in df.collect()}
    assert got["Apexx via CardPay zapcard"] == ("CardPay", "zapcard")
    assert got["card-eu"] == ("PreAuth", "eu")
    assert got["Alpha visa "][1] is None and got["Beta visa."][1] is None and got["Gamma visa\n"][1] is None
    assert got[None] == ("PreAuth", None) and got["cardpay x"][0] == "PreAuth"


def _sides(spark, payment_rows, trade_rows=()):
    trades = table(spark, "trades", list(trade_rows))
    rates = spark.createDataFrame([], "asset string, date date, risk_factor double")
    pays = table(spark, "payments", payment_rows)
    risk = spark.createDataFrame([], "payment_processor string, date date, risk_rank long")
    with_risk = payments.with_processor_risk(payments.classify_payments(pays), risk)
    return activity.trade_side(trades, rates), activity.payment_side(with_risk)


def test_day_with_both_payment_actions_and_no_trade(spark):
    p = [{"payment_id": 1, "binary_user_id": 5, "transaction_time": ts("2022-03-01 10:00:00"), "category": "Client Deposit", "amount_usd": m(100)},
         {"payment_id": 2, "binary_user_id": 5, "transaction_time": ts("2022-03-01 11:00:00"), "category": "Client Withdrawal", "amount_usd": m(-40)}]
    t, s = _sides(spark, p)
    two = activity.activity_daily(t, s, merge_rows=False).collect()
    assert len(two) == 2
    one = activity.activity_daily(t, s, merge_rows=True).collect()
    assert len(one) == 1 and one[0].deposit_value == Decimal("100") and one[0].withdrawal_value == Decimal("40")


def _mt5(spark, rate_day):
    deals = table(spark, "mt5_deals", [{"login": 1, "deal_date": d("2022-06-10"), "entry": "out", "sum_profit": m(10), "sum_storage": m(-1), "count_deals": 1, "count_win_deals": 1}])
    accts = table(spark, "mt5_accounts", [{"login": 1, "binary_user_id": 9, "trading_group": "g", "srvid": 1, "currency": "EUR"}])
    fx = table(spark, "fx_rates", [{"rate_date": d(rate_day), "source_currency": "EUR", "target_currency": "USD", "rate": Decimal("1.1")}])
    return deals, accts, fx


def test_mt5_previous_day_rate_and_sign(spark):
    deals, accts, fx = _mt5(spark, "2022-06-09")
    daily = trading.mt5_trade_totals(deals, accts, fx, ["binary_user_id", "date"], "2022-01-01", "2022-07-01").first()
    assert daily.mt5_pnl_usd == Decimal("9.9000")
    empty = table(spark, "bo_pnl", [])
    pays = table(spark, "payments", [])
    rarest = spark.createDataFrame([], "binary_user_id bigint, card_issuer_popularity double")
    tot = activity.activity_totals(empty, pays, deals, accts, fx, rarest).first()
    assert tot.mt5_pnl_usd == Decimal("-9.9000")


def test_mt5_missing_previous_day_rate(spark):
    deals, accts, fx = _mt5(spark, "2022-06-08")
    exact = trading.mt5_trade_totals(deals, accts, fx, ["binary_user_id", "date"], "2022-01-01", "2022-07-01").first()
    assert exact.mt5_pnl_usd is None
    asof = trading.mt5_trade_totals(deals, accts, fx, ["binary_user_id", "date"], "2022-01-01", "2022-07-01", fx="asof").first()
    assert asof.mt5_pnl_usd == Decimal("9.9000")


def test_running_totals_as_written_and_carried(spark):
    bo = table(spark, "bo_pnl", [{"binary_user_id": 3, "sell_txn_date": d("2022-02-01"), "underlying_symbol": "S", "sum_buy_price_usd": m(20),
                                 "sum_buy_price_usd_minus_sell_price_usd": m(-5), "total_contracts": 2, "client_win_count": 1}])
    pays = table(spark, "payments", [{"payment_id": 1, "binary_user_id": 3, "transaction_time": ts("2022-02-02 09:00:00"), "category": "Client Deposit", "amount_usd": m(50)}])
    deals, accts, fx = (table(spark, "mt5_deals", []), table(spark, "mt5_accounts", []), table(spark, "fx_rates", []))
    written = activity.user_daily_summary(bo, pays, deals, accts, fx).orderBy("date").collect()
    assert [(r.cumulative_pnl_usd, r.cumulative_contract_count) for r in written] == [(Decimal("5"), 2), (Decimal("0"), 1)]
    carried = activity.user_daily_summary(bo, pays, deals, accts, fx, carry_forward=True).orderBy("date").collect()
    assert [(r.cumulative_pnl_usd, r.cumulative_contract_count) for r in carried] == [(Decimal("5"), 2), (Decimal("5"), 3)]


def test_payment_without_cashier_row_gets_rank_one(spark):
    cashier = table(spark, "cashier", [{"transaction_date": d("2022-01-10"), "pp": "Alpha zap", "PIN": "CR1", "Approved": "Y", "TraceID": 1},
                                       {"transaction_date": d("2022-01-11"), "pp": "Alpha zap", "PIN": "CR1", "Approved": "Y", "TraceID": 2}])
    risk = table(spark, "processor_risk", [{"payment_processor": "zap", "risk_rank": 3, "level_rank": "high", "date_risk_start": d("2022-01-01"), "date_risk_end": d("2022-01-10")}])
    pays = table(spark, "payments", [{"payment_id": i, "binary_user_id": 1, "transaction_time": ts(f"2022-01-{day} 08:00:00"), "category": "Client Deposit",
                                      "amount_usd": m(1), "payment_processor": "zap"} for i, day in enumerate(["09", "10", "11"])])
    day_risk = payments.processor_day_risk(cashier, risk)
    got = {r.date: r.action_suspiciency for r in payments.payment_activity(payments.with_processor_risk(payments.classify_payments(pays), day_risk)).collect()}
    assert got == {d("2022-01-09"): 1, d("2022-01-10"): 3, d("2022-01-11"): 1}


def test_null_safe_join_keeps_null_group(spark):
    a = spark.createDataFrame([(None, 1), (2, 2)], "k bigint, x int")
    b = spark.createDataFrame([(None, "n"), (2, "t")], "k bigint, y string")
    got = {r.k: r.y for r in join_null_safe(a, b, ["k"]).collect()}
    assert got == {None: "n", 2: "t"}


def test_cash_cycling_flags_money_passed_through_untraded(spark):
    from riskfeatures.operators import monitoring

    # Made-up cash movements: user 1 deposits and withdraws without trading, user 2 trades in between.
    p = []
    for i, (user, day, cat, amt) in enumerate([
        (1, "2022-03-01", "Client Deposit", 100), (1, "2022-03-04", "Client Withdrawal", -90),
        (2, "2022-03-01", "Client Deposit", 100), (2, "2022-03-04", "Client Withdrawal", -90),
        (3, "2022-03-01", "Client Deposit", 100), (3, "2022-03-20", "Client Withdrawal", -90),
    ]):
        p.append({"payment_id": i, "binary_user_id": user, "transaction_time": ts(f"{day} 10:00:00"), "category": cat, "amount_usd": m(amt)})
    pays = table(spark, "payments", p + [p[0]])
    bo = table(spark, "bo_pnl", [{"binary_user_id": 2, "sell_txn_date": d("2022-03-02"), "underlying_symbol": "S", "sum_buy_price_usd": m(50)}])
    got = monitoring.cash_cycling(pays, bo, table(spark, "mt5_deals", []), table(spark, "mt5_accounts", [])).collect()
    assert [(r.binary_user_id, r.date, r.deposit_usd, r.withdrawal_usd, r.withdrawn_share) for r in got] == [
        (1, d("2022-03-04"), Decimal("100"), Decimal("90"), 0.9)
    ]


def test_audit_statuses_keep_duplicates_and_missing(spark):
    from riskfeatures.operators import audit

    dataset = spark.createDataFrame([(1,), (2,), (3,)], "binary_user_id bigint")
    # Made-up account statuses: user 1 has two, user 3 none.
    status = spark.createDataFrame([(1, "disabled"), (1, "locked"), (2, "disabled")], "binary_user_id bigint, status_code string")
    got = sorted(audit.audit_statuses(dataset, status).collect(), key=lambda r: (r.status_code is None, r.status_code))
    assert [r.status_code for r in got] == ["disabled", "disabled", "locked", None]


def test_holdout_auc_ranks_scores(spark):
    from riskfeatures.functions.sampling import hash_draw
    from riskfeatures.operators import models

    ids = spark.range(1, 4000).select(F.col("id").alias("binary_user_id"))
    held = ids.where(hash_draw(F.col("binary_user_id"), 0.2, "holdout"))
    labels = held.select("binary_user_id", (F.col("binary_user_id") % 2).alias("label"))
    perfect = labels.select("binary_user_id", F.col("label").cast("double").alias("score"))
    auc, pos, neg = models.holdout_auc(perfect, labels)
    assert auc == 1.0 and pos > 300 and neg > 300


def _issuer_inputs(spark):
    # Made-up card attempts: user 1 (login CR1) uses issuer A three times, user 2 (CR2) issuer B once,
    # user 3 (CR3) never tries a card; all live in residence r.
    accounts = table(spark, "accounts", [{"loginid": f"CR{u}", "binary_user_id": u, "residence": "r"} for u in (1, 2, 3)])
    cashier = table(spark, "cashier", [{"transaction_date": d("2022-02-01"), "PIN": "CR1", "card_issuer": "A"}] * 3
                    + [{"transaction_date": d("2022-02-01"), "PIN": "CR2", "card_issuer": "B"}])
    profiles = table(spark, "profiles", [{"binary_user_id": u, "residence": "r"} for u in (1, 2, 3)])
    pays = table(spark, "payments", [{"payment_id": 1, "binary_user_id": 1, "transaction_time": ts("2022-02-03 08:00:00"),
                                      "category": "Client Deposit", "amount_usd": m(100), "payment_processor": "zap"}])
    return accounts, cashier, profiles, pays


def test_issuer_risk_residence_fan_out_and_per_user(spark):
    accounts, cashier, profiles, pays = _issuer_inputs(spark)
    pop = payments.issuer_popularity(cashier, accounts)
    assert {(r.card_issuer, r.card_issuer_popularity) for r in pop.collect()} == {("A", 0.75), ("B", 0.25)}
    rarest = {r.binary_user_id: r.card_issuer_popularity for r in payments.rarest_issuer(accounts, cashier, pop).collect()}
    assert rarest == {1: 0.75, 2: 0.25, 3: 1.0}
    risk = spark.createDataFrame([], "payment_processor string, date date, risk_rank long")
    side = activity.payment_side(payments.with_processor_risk(payments.classify_payments(pays), risk), major_pp=True)
    fan = activity.issuer_risk_as_written(side, profiles, pop).first()
    assert (fan["count"], fan["value"], fan["card_issuer_risk"]) == (2, Decimal("200"), 0.75)
    per_user = activity.issuer_risk_per_user(side, payments.rarest_issuer(accounts, cashier, pop)).first()
    assert (per_user["count"], per_user["value"], round(per_user["card_issuer_risk"], 9)) == (1, Decimal("100"), 0.25)


def test_processor_under_two_families_repeats_a_payment(spark):
    cashier = table(spark, "cashier", [{"transaction_date": d("2022-02-01"), "pp": f"{fam} visa", "PIN": "CR1"} for fam in ("CardPay", "Fiserv")])
    risk = table(spark, "processor_risk", [])
    pays = table(spark, "payments", [{"payment_id": 1, "binary_user_id": 1, "transaction_time": ts("2022-02-01 08:00:00"),
                                      "category": "Client Deposit", "amount_usd": m(10), "payment_processor": "visa"}])
    classified = payments.classify_payments(pays)
    counted = payments.with_processor_risk(classified, payments.processor_day_risk(cashier, risk))
    assert [r.times for r in counted.collect()] == [2]  # one row that counts twice, not two copies
    repeated = payments.payment_activity(payments.with_processor_risk(classified, payments.processor_day_risk(cashier, risk))).first()
    assert (repeated.action_count, repeated.value) == (2, Decimal("20"))
    once = payments.payment_activity(payments.with_processor_risk(classified, payments.processor_day_risk(cashier, risk, unique=True))).first()
    assert (once.action_count, once.value) == (1, Decimal("10"))


def test_agent_deposit_counts_in_narrow_but_not_in_summary(spark):
    pays = table(spark, "payments", [{"payment_id": 1, "binary_user_id": 4, "transaction_time": ts("2022-02-03 08:00:00"),
                                      "category": "Payment Agent Deposit", "amount_usd": m(30), "source_id": 3}])
    risk = spark.createDataFrame([], "payment_processor string, date date, risk_rank long")
    narrow = payments.payment_activity(payments.with_processor_risk(payments.classify_payments(pays), risk)).collect()
    assert [(r.platform, r.action, r.action_count, r.value, r.action_suspiciency) for r in narrow] == [("Multipliers", "deposit", 1, Decimal("30"), 1)]
    empty = [table(spark, n, []) for n in ("bo_pnl", "mt5_deals", "mt5_accounts", "fx_rates")]
    assert activity.user_daily_summary(empty[0], pays, empty[1], empty[2], empty[3]).count() == 0


def test_zero_turnover_gives_null_percentages(spark):
    bo = table(spark, "bo_pnl", [{"binary_user_id": 5, "sell_txn_date": d("2022-02-01"), "underlying_symbol": "S", "sum_buy_price_usd": m(0),
                                 "sum_buy_price_usd_minus_sell_price_usd": m(0), "total_contracts": 1}])
    empty = [table(spark, n, []) for n in ("payments", "mt5_deals", "mt5_accounts", "fx_rates")]
    r = activity.user_daily_summary(bo, *empty).first()
    assert r.bo_profit_percentage is None and r.cumulative_bo_profit_percentage is None


def test_transfers_with_missing_ends_keep_null_groups(spark):
    rows = [{"order_id": 1, "from_binary_user_id": None, "to_binary_user_id": 7, "amount_usd": m(1), "transaction_time": ts("2022-03-01 10:00:00")},
            {"order_id": 2, "from_binary_user_id": 7, "to_binary_user_id": None, "amount_usd": m(2), "transaction_time": ts("2022-03-01 11:00:00")}]
    from riskfeatures.operators import flows

    got = flows.p2p_flow(table(spark, "transfers", rows), ordered=False).collect()
    a = [r for r in got if r.binary_user_id == 7][0]
    assert (a.distinct_sender_count, a.distinct_receiver_count, a.order_count_in, a.order_count_out) == (0, 0, 1, 1)
    assert len([r for r in got if r.binary_user_id is None]) == 2
