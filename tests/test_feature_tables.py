"""Feature tables and daily reports of two users over three days, worked out by hand.

User 7 trades and pays; user 8 trades once and is paid by an agent.  Processor ``zap`` appears under two
families on 1 March, so a payment through it counts twice wherever processor rows are joined as they
stand.  Both users live where two card issuers are known, which doubles payments again in the wide table.
"""

import tempfile
from collections import Counter

import pytest

from riskfeatures.operators import activity
from riskfeatures.plans import catalog, features
from riskfeatures.sources.tables import Tables

from tests.helpers import d, m, table, ts

A, B, C = (d(f"2022-03-0{n}") for n in (1, 2, 3))


def _rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _tables():
    bo = "binary_user_id sell_txn_date underlying_symbol display_name sum_buy_price_usd winning_turnover_usd sum_buy_price_usd_minus_sell_price_usd client_win_count total_contracts year_month"
    trade = "trade_date binary_user_id platform asset asset_type number_of_trades closed_pnl_usd"
    pay = "payment_id binary_user_id transaction_time category amount_usd currency_code payment_processor source_id"
    return {
        "bo_pnl": _rows(bo, (7, A, "R10", "Ten", m(100), m(60), m(20), 1, 2, A), (7, C, "R10", "Ten", m(50), m(50), m(-30), 2, 2, A), (8, C, "R10", "Ten", m(10), m(0), m(10), 0, 1, A)),
        "trades": _rows(trade, (A, 7, "bo", "Ten", "synthetic", 2, m("20.4")), (A, 7, "bo", "Ten", "synthetic", 1, m("1.5")), (A, 7, "mt5", "Gold", "metal", 4, m(-5)), (C, 8, "bo", "Ten", None, 1, m(3))),
        "payments": _rows(
            pay, (1, 7, ts("2022-03-01 09:00:00"), "Client Deposit", m(200), "USD", "zap", 1), (2, 7, ts("2022-03-01 10:00:00"), "Client Deposit", m(40), "EUR", "zap", 1),
            (3, 7, ts("2022-03-01 11:00:00"), "Client Deposit", m(10), "EUR", "pop", 1), (4, 7, ts("2022-03-02 11:00:00"), "Client Withdrawal", m(-70), "USD", "zap", None),
            (5, 8, ts("2022-03-03 11:00:00"), "Payment Agent Deposit", m(5), "USD", None, 9), (6, 8, ts("2022-03-03 12:00:00"), "Bonus", m(99), "USD", None, 1),
        ),
        "cashier": _rows("transaction_date pp Approved TraceID PIN card_issuer", (A, "CardPay zap", "Y", 1, "CR7", "A"), (A, "Acquired zap", "N", 2, "CR7", "A"), (B, "CardPay zap", "N", 3, "CR8", "B")),
        "processor_risk": _rows("payment_processor risk_rank level_rank date_risk_start date_risk_end", ("zap", 3, "high", d("2022-01-01"), A), ("zap", 2, "medium", B, d("2022-12-31"))),
        "accounts": _rows("loginid binary_user_id residence", ("CR7", 7, "fr"), ("CR8", 8, "fr")),
        "profiles": _rows("binary_user_id residence", (7, "fr"), (8, "fr")),
        "mt5_accounts": _rows("login binary_user_id currency", (70, 7, "EUR")),
        "mt5_deals": _rows("login deal_date entry sum_profit sum_storage count_win_deals count_deals", (70, B, "out", m(10), m(-1), 1, 2)),
        "fx_rates": _rows("rate_date source_currency target_currency rate", (A, "EUR", "USD", m("1.5"))),
    }


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="riskfeatures-days-")
    for name, rows in _tables().items():
        table(spark, name, rows).write.parquet(f"{path}/{name}.parquet")
    return path


TRADES = [(A, 7, "bo", "trade", 3, 22, 0.5), (A, 7, "mt5", "trade", 4, -5, 0.0), (C, 8, "bo", "trade", 1, 3, 0.6)]
PAYMENTS = [(C, 8, "others", "deposit", 1, 5, 1.0), (A, 7, "web", "deposit", 5, 490, 3.0), (B, 7, "others", "withdrawal", 1, -70, 2.0)]
DAILY = [
    (A, 7, 5, None, 490, None, 3, None, "EUR", None, 7, 17, 0.5, "synthetic"),
    (B, 7, None, 1, None, 70, None, 2, None, "USD", None, None, None, None),
    (C, 8, 1, None, 5, None, 1, None, "USD", None, 1, 3, 0.6, None),
]


def _wide(times, risk_7, risk_8):
    """The wide rows with payments counted so many times."""
    return [
        (A, 7, 5 * times, 490 * times, 3, "EUR", "zap", risk_7, *[None] * 6, 7, 17, 0.5, "synthetic"),
        (B, 7, *[None] * 6, times, 70 * times, 2, "USD", "zap", risk_7, *[None] * 4),
        (C, 8, times, 5 * times, 1, "USD", None, risk_8, *[None] * 6, 1, 3, 0.6, None),
    ]


EXPECTED = {
    "payment_activity": [(day, user, platform, n, value, risk, action) for day, user, platform, action, n, value, risk in PAYMENTS],
    "activity_narrow": TRADES + PAYMENTS,
    "activity_narrow_unique_processor": [*TRADES, PAYMENTS[0], (A, 7, "web", "deposit", 3, 250, 3.0), PAYMENTS[2]],
    "activity_daily": DAILY,
    "activity_daily_merged": DAILY,
    "activity_wide": _wide(2, 0.67, 0.67),
    "activity_wide_user_issuer": _wide(1, 0.33, 0.67),
    "user_risk_profile": [(7, 0.5, "Ten", 0.0, "Gold", "EUR", "zap", 3, "USD", "zap", 2), (8, 0.6, "Ten", None, None, "USD", None, 1, None, None, None)],
    "moving_average_metrics": [
        (7, A, 250 / 7, 250 / 30, 0.0, 0.0, 100 / 7, 100 / 30, -20 / 7, -20 / 30),
        (7, B, 250 / 7, 250 / 30, 10.0, 70 / 30, 100 / 7, 100 / 30, -6.5 / 7, -6.5 / 30),
        (7, C, 250 / 7, 250 / 30, 10.0, 70 / 30, 150 / 7, 5.0, 23.5 / 7, 23.5 / 30),
        (8, C, 0.0, 0.0, 0.0, 0.0, 10 / 7, 10 / 30, -10 / 7, -10 / 30),
    ],
    "top_winners_losers": [
        (A, "winner", 1, 7, -20), (A, "loser", 1, 7, -20), (B, "winner", 1, 7, 13.5), (B, "loser", 1, 7, 13.5),
        (C, "winner", 1, 7, 30), (C, "winner", 2, 8, -10), (C, "loser", 1, 8, -10), (C, "loser", 2, 7, 30),
    ],
    "winner_recurrence": [(7, "winner", 3, A, C, 23.5, 1), (7, "loser", 3, A, C, 23.5, 1), (8, "winner", 1, C, C, -10, 2), (8, "loser", 1, C, C, -10, 1)],
    "winner_breakdown": [
        (A, "winner", 1, 7, "bo", "R10", -20, 2, 1), (A, "loser", 1, 7, "bo", "R10", -20, 2, 1),
        (B, "winner", 1, 7, "mt5", "all", 13.5, 2, 1), (B, "loser", 1, 7, "mt5", "all", 13.5, 2, 1),
        (C, "winner", 1, 7, "bo", "R10", 30, 2, 2), (C, "loser", 2, 7, "bo", "R10", 30, 2, 2),
        (C, "winner", 2, 8, "bo", "R10", -10, 1, 0), (C, "loser", 1, 8, "bo", "R10", -10, 1, 0),
    ],
    "market_daily_metrics": [
        (A, "metal", 1, 0, 0, None, 4, -5), (A, "synthetic", 1, 100, -20, 0.5, 0, 0), (C, "synthetic", 2, 60, 20, 2 / 3, 0, 0),
    ],
}


def _plain(rows):
    """Rows as a multiset, numbers rounded so that decimals and floats compare."""
    return Counter(tuple(v if v is None or isinstance(v, str) or hasattr(v, "year") else round(float(v), 9) for v in row) for row in rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, folder, name):
    assert _plain(getattr(catalog, name)(spark, folder).collect()) == _plain(EXPECTED[name])


def test_totals_per_user(spark, folder):
    t = Tables(spark, folder)
    got = activity.activity_totals(t.bo_pnl, t.payments, t.mt5_deals, t.mt5_accounts, t.fx_rates, features.rarest(t), start="2022-03-01")
    assert _plain(got.collect()) == _plain([(7, 150, 110, 10, 3, 4, 250, 70, 3, 1, -13.5, 1, 2, 0.67), (8, 10, 0, -10, 0, 1, *[0] * 7, 0.33)])


def test_running_totals_that_carry_over_idle_days(spark, folder):
    columns = ["binary_user_id", "date", "cumulative_bo_turnover_usd", "cumulative_bo_pnl_usd", "cumulative_deposit_usd", "cumulative_withdrawal_usd",
               "cumulative_mt5_pnl_usd", "pnl_usd", "cumulative_pnl_usd", "contract_count", "cumulative_contract_count"]
    got = catalog.user_daily_summary_carried(spark, folder).select(columns)
    assert _plain(got.collect()) == _plain([
        (7, A, 100, -20, 250, 0, 0, -20, -20, 5, 5), (7, B, 100, -20, 250, 70, 13.5, 13.5, -6.5, 3, 8),
        (7, C, 150, 10, 250, 70, 13.5, 30, 23.5, 2, 10), (8, C, 10, -10, 0, 0, 0, -10, -10, 1, 1),
    ])
