"""Early activity, feature leaks, deposit outcomes, list repairs and copied trades against plain Python."""

import datetime as dt
import random
import re
import unicodedata
from collections import defaultdict

import pytest

from riskfeatures.operators import copied_trades, feature_report, labels, list_repairs, monitoring
from riskfeatures.plans import catalog, features
from riskfeatures.sources.tables import Tables

from tests.helpers import d, m, table


@pytest.fixture(params=["sf001", "odd"])
def tables(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, Tables(spark, folder)


def _once(payments):
    return {p.payment_id: p for p in payments.collect()}.values()


def _total(values):
    return sum((v for v in values if v is not None), m(0))


def test_first_thirty_days_only(spark, tables):
    folder, t = tables
    joined = {p.binary_user_id: p.user_date.joined for p in t.profiles.collect() if p.user_date and p.user_date.joined}
    labelled = {r.binary_user_id: r.label for r in features.label_rows(t, filter_positives=True).collect()}
    users = {u for u in labelled if joined[u] <= d("2022-08-02")}
    owner = {a.loginid: a.binary_user_id for a in t.accounts.collect()}

    def early(rows, user, day):
        kept = defaultdict(list)
        for r in rows:
            u = user(r)
            if u in users and joined[u] <= day(r) <= joined[u] + dt.timedelta(29):
                kept[u].append(r)
        return kept

    trades = early(t.trades.collect(), lambda r: r.binary_user_id, lambda r: r.trade_date)
    payments = early(_once(t.payments), lambda r: r.binary_user_id, lambda r: r.transaction_time.date())
    cards = early(t.cashier.collect(), lambda r: owner.get(r.PIN), lambda r: r.transaction_date)
    transfers = t.transfers.collect()
    received = early(transfers, lambda r: r.to_binary_user_id, lambda r: r.transaction_time.date())
    sent = early(transfers, lambda r: r.from_binary_user_id, lambda r: r.transaction_time.date())
    expected = set()
    for u in users:
        deposits = [p for p in payments[u] if p.category == "Client Deposit"]
        withdrawals = [p for p in payments[u] if p.category == "Client Withdrawal"]
        expected.add((
            u, len({r.trade_date for r in trades[u]}), sum(r.number_of_trades or 0 for r in trades[u]), _total(r.closed_pnl_usd for r in trades[u]),
            len(deposits), _total(p.amount_usd for p in deposits), len(withdrawals), -_total(p.amount_usd for p in withdrawals),
            min(((p.transaction_time.date() - joined[u]).days for p in deposits), default=None),
            len(cards[u]), len({r.card_issuer for r in cards[u]} - {None}), _total(r.amount_usd for r in received[u]), _total(r.amount_usd for r in sent[u]), labelled[u],
        ))
    rows = catalog.early_fraud_dataset(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(users)


def test_feature_leaks_against_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, int(rng.random() < 0.4), rng.choice([None, 1, 2, 3]), d("2022-01-01") + dt.timedelta(rng.randrange(20)), None) for i in range(120)]
    data = spark.createDataFrame(rows, "binary_user_id long, label long, few long, day date, empty double")
    got = {r.feature: tuple(r)[1:] for r in feature_report.feature_leak_report(data).collect()}
    for at, name in [(2, "few"), (3, "day")]:
        sides = [[r[at] for r in rows if r[1] == label] for label in (1, 0)]
        high, low = ([v for v in side if v is not None] for side in sides)
        auc = sum((a > b) + 0.5 * (a == b) for a in high for b in low) / len(high) / len(low)
        assert got[name] == pytest.approx((*(side.count(None) / len(side) for side in sides), auc), abs=1e-12)
    assert got["empty"] == (1.0, 1.0, None) and len(got) == 3
    nobody = feature_report.feature_leak_report(data.limit(0)).collect()
    assert sorted(map(tuple, nobody)) == [("day", None, None, None), ("empty", None, None, None), ("few", None, None, None)]


def test_every_signup_feature_is_reported(spark, sf0001):
    assert catalog.feature_leak_report(spark, sf0001).count() == 15


def test_week_after_outsized_deposits(spark, tables):
    folder, t = tables
    owner = {a.login: a.binary_user_id for a in t.mt5_accounts.collect()}
    withdrawals = [(p.binary_user_id, p.transaction_time.date(), p.amount_usd) for p in _once(t.payments) if p.category == "Client Withdrawal"]
    options, deals = t.bo_pnl.collect(), t.mt5_deals.collect()
    expected = set()
    for r in monitoring.outsized_deposits(t.payments).collect():
        user, week = r.binary_user_id, {r.date + dt.timedelta(n) for n in range(8)}
        inside = [o for o in options if o.sell_txn_date in week]
        own = [o for o in inside if o.binary_user_id == user]
        expected.add((
            r.date, user, r.deposit_usd, -_total(a for u, day, a in withdrawals if u == user and day in week),
            _total(o.sum_buy_price_usd for o in own), -_total(o.sum_buy_price_usd_minus_sell_price_usd for o in own),
            -_total(o.sum_buy_price_usd_minus_sell_price_usd for o in inside),
            sum(x.count_deals for x in deals if owner.get(x.login) == user and x.deal_date in week),
        ))
    assert {tuple(r) for r in catalog.outsized_deposit_outcomes(spark, folder).collect()} == expected


def test_repairs_against_plain_python(spark, tables):
    folder, t = tables
    form = lambda text: unicodedata.normalize("NFKC", text)
    key = lambda text: form(text).lower().strip(" ")
    accounts, profiles = t.accounts.collect(), {p.binary_user_id for p in t.profiles.collect()}
    tokens = {r.loginid for r in labels.watchlist_tokens(t.watchlists).collect()}
    written = defaultdict(set)
    for a in accounts:
        if re.search("(CR|MX|MLT|MF)[0-9]", a.loginid):
            written[a.loginid].add(a.binary_user_id)
        if a.email and "@" in a.email:
            written[a.email].add(a.binary_user_id)
    for u in profiles:
        if re.fullmatch("[0-9]{7,8}", str(u)):
            written[str(u)].add(u)
    flagged = {u for token in tokens for u in written.get(token, ())}
    expected = set()
    for token in tokens - set(written):
        for piece in re.findall(r"(?:[^\W_]|[@.+\-_])+", form(token)):
            found = {(a.binary_user_id, "login") for a in accounts if key(a.loginid) == piece.lower()}
            if "@" in piece:
                found |= {(a.binary_user_id, "email") for a in accounts if a.email and key(a.email) == piece.lower()}
            if re.fullmatch("[0-9]+", piece) and int(piece) in profiles:
                found.add((int(piece), "user_id"))
            expected |= {(token, u, kind, u in flagged) for u, kind in found if u is not None}
    rows = catalog.watchlist_repairs(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_repairs_of_odd_spellings(spark):
    # Made-up entries: full-width letters, a no-break space, leading zeros and an upper-case email.
    accounts = table(spark, "accounts", [{"loginid": "CR1", "binary_user_id": 10, "email": " Ann@X.example"}, {"loginid": "CR2", "email": "b@x.example"}, {"loginid": "CR3", "binary_user_id": 30}])
    profiles = table(spark, "profiles", [{"binary_user_id": 1000001}])
    cells = ["ＣＲ1", "id:0001000001", "ANN@x.example;cr2", "x cr3", "CR3", "99999999999999999999999", "0"]
    tokens = spark.createDataFrame([(c,) for c in cells], "loginid string")
    got = list_repairs.watchlist_repairs(labels.token_matches(tokens, accounts, profiles), tokens, accounts, profiles)
    assert {tuple(r) for r in got.collect()} == {
        ("ＣＲ1", 10, "login", False), ("id:0001000001", 1000001, "user_id", False),
        ("ANN@x.example;cr2", 10, "email", False), ("x cr3", 30, "login", True),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_alike_pairs_against_all_pairs(spark, seed):
    rng = random.Random(seed)
    users = {}
    for u in range(60):  # every third user copies parts of an earlier one, with slightly other stakes
        model = users[rng.randrange(u)] if u % 3 == 2 else {}
        mine = {k: round(x * rng.uniform(0.88, 1.12), 2) for k, x in model.items() if rng.random() < 0.7}
        for _ in range(rng.randrange(1, 12)):
            mine.setdefault((rng.randrange(4), rng.choice("AB" if u % 2 else "ABCDE")), rng.choice([1, 10, 10.99, 11.12, 9, 500]))
        users[u] = mine
    rows = [(u, d("2022-03-01") + dt.timedelta(day), asset, m(x)) for u, mine in users.items() for (day, asset), x in mine.items()]
    stakes = spark.createDataFrame(rows, "binary_user_id long, date date, asset string, stake decimal(38,4)")
    expected = {}
    for u in users:
        for v in users:
            if (len(users[u]), u) < (len(users[v]), v):
                both = [(m(users[u][k]), m(users[v][k])) for k in users[u].keys() & users[v].keys()]
                shared = sum(min(p) >= max(p) * m("0.9") for p in both)
                if shared >= max(3, len(users[u]) / 2):
                    expected[u, v] = shared
    assert {(r.u, r.v): r.shared for r in copied_trades.alike_pairs(stakes).collect()} == expected and expected
    groups = copied_trades.similar_trades(stakes).collect()
    assert {r.binary_user_id for r in groups} == {u for pair in expected for u in pair}
    assert all(r.group_size == sum(o.group_id == r.group_id for o in groups) for r in groups)


def test_users_who_meet_once_by_chance_are_not_compared(spark):
    """Users 1 and 2 trade alike on three days, user 3 only on one of them."""
    stakes = {1: (10, 20, 30), 2: (10, 20, 30), 3: (10, 90, 900)}
    rows = [(u, d(f"2022-03-0{day}"), "A", m(x)) for u, mine in stakes.items() for day, x in enumerate(mine, 1)]
    frame = spark.createDataFrame(rows, "binary_user_id long, date date, asset string, stake decimal(38,4)")
    assert [(r.u, r.v) for r in copied_trades.candidate_pairs(frame).collect()] == [(1, 2)]


def test_users_of_a_single_asset_can_be_alike(spark):
    accounts = table(spark, "accounts", [{"loginid": f"CR{u}", "binary_user_id": u} for u in (1, 2, 3)] + [{"loginid": "VRTC1", "binary_user_id": 4}])
    stakes = {"CR1": 63, "CR2": 65, "CR3": 80, "VRTC1": 63}  # 63 and 65 lie on two sides of a power of two
    rows = [{"loginid": login, "trade_date": d(f"2022-03-0{day}"), "asset": "A", "turnover_usd": m(x)} for login, x in stakes.items() for day in (1, 2, 3)]
    got = copied_trades.similar_trades(copied_trades.stakes_per_asset_day(table(spark, "login_trades", rows), accounts)).collect()
    assert {tuple(r) for r in got} == {(1, 1, 2, 1, 3), (1, 2, 2, 1, 3)}
