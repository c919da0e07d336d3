import datetime as dt
import random

from riskfeatures.operators import flows, reference_sql
from riskfeatures.operators.components import connected_components
from riskfeatures.plans import catalog

from tests.helpers import m, table, ts
from tests.oracle import assert_same_rows


def test_p2p_flow_of_a_few_transfers(spark):
    day = ts("2022-03-01 10:00:00")
    rows = [(1, 10, 20, "5", day), (2, 10, 20, "7", day), (None, 30, 20, None, day), (4, 20, 10, "2", day), (5, 10, 20, "99", ts("2021-12-31 23:59:59"))]
    names = ("order_id", "from_binary_user_id", "to_binary_user_id", "amount_usd", "transaction_time")
    transfers = table(spark, "transfers", [dict(zip(names, (o, a, b, x and m(x), t), strict=True)) for o, a, b, x, t in rows])
    got = [tuple(r) for r in flows.p2p_flow(transfers).collect()]
    assert got[0] == (20, 12, 2, 2, 2, 1, 1)
    assert set(got[1:]) == {(10, 2, 1, 1, 12, 2, 1), (30, None, None, None, None, 0, 1)}


def test_p2p_pair_totals_matches_reference_sql(spark, sf001):
    assert_same_rows(catalog.p2p_pair_totals(spark, sf001), reference_sql("p2p_pair_totals"), sf001)


def test_p2p_flow_keeps_null_sides_apart(spark):
    from decimal import Decimal
    import datetime as dt

    from riskfeatures.operators.flows import p2p_flow
    from riskfeatures.sources.tables import SCHEMAS

    t = dt.datetime(2022, 3, 1, 12, 0)
    rows = [
        (1, 10, 20, Decimal("10"), t),
        (2, 10, 20, Decimal("5"), t),
        (3, 20, 30, Decimal("3"), t),
        (4, None, 10, Decimal("1"), t),
        (5, 10, None, Decimal("2"), t),
        (6, 10, 20, Decimal("7"), dt.datetime(2021, 12, 31, 23, 59)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["transfers"])
    got = {(r.binary_user_id, r.amount_usd_in): r for r in p2p_flow(df).collect()}
    b = got[(20, Decimal("15"))]
    assert (b.order_count_in, b.distinct_sender_count, b.amount_usd_out, b.order_count_out) == (2, 1, Decimal("3"), 1)
    a = [r for r in got.values() if r.binary_user_id == 10][0]
    assert a.amount_usd_in == Decimal("1") and a.order_count_out == 3 and a.distinct_receiver_count == 1
    c = [r for r in got.values() if r.binary_user_id == 30][0]
    assert c.amount_usd_out is None and c.order_count_out is None
    nulls = [r for r in got.values() if r.binary_user_id is None]
    assert len(nulls) == 2


def test_components_of_a_long_shuffled_chain(spark):
    ids = list(range(500))
    random.Random(3).shuffle(ids)
    edges = list(zip(ids, ids[1:], strict=False)) + [(900, 901), (950, 950), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**dict.fromkeys(ids, 0), 900: 900, 901: 900, 950: 950}


def test_components_around_busy_nodes(spark):
    """Nodes with thousands of neighbours are joined by broadcast and give the same components."""
    edges = [(1, n) for n in range(10, 3010)] + [(n, 5) for n in range(4000, 6500)] + [(2000, 9000), (9000, 9001), (7000, 7001)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**dict.fromkeys([1, *range(10, 3010), 9000, 9001], 1), **dict.fromkeys([5, *range(4000, 6500)], 5), 7000: 7000, 7001: 7000}


def test_chains_through_a_node_with_many_arrivals(spark):
    """Money that arrives often leads on within a week of any arrival, up to three transfers away."""
    week, start = 7 * 24 * 3600, ts("2022-02-01 00:00:00")
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    moves = [(1, 2, t) for t in (0, 3600, 5 * week)] + [(2, 3, 3600 + week), (2, 4, 3601 + week), (2, 5, 5 * week), (3, 6, week), (3, 7, 3600 + 2 * week), (7, 8, 2 * week + 7200), (2, 1, 60)]
    rows = [{"from_binary_user_id": a, "to_binary_user_id": b, "transaction_time": at(t)} for a, b, t in moves]
    sources = spark.createDataFrame([(1,), (None,)], "binary_user_id long")
    got = {r.binary_user_id: (r.hops, r.earliest_arrival) for r in flows.multi_hop_money_flow(table(spark, "transfers", rows), sources).collect()}
    assert got == {2: (1, at(0)), 3: (2, at(3600 + week)), 5: (2, at(5 * week)), 7: (3, at(3600 + 2 * week))}


def test_status_audit_keeps_every_dataset_row(spark, sf0001):
    statuses = catalog.audit_statuses(spark, sf0001)
    assert statuses.columns == ["status_code"]
    assert statuses.count() >= catalog.training_dataset(spark, sf0001).count() > 0
