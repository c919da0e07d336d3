-- Transitions between the action mixes of a user's consecutive active days.
WITH asset_daily AS (
    SELECT display_name AS asset, sell_txn_date AS date,
           CAST(SUM(coalesce(client_win_count, 0)) AS BIGINT) AS wins,
           CAST(SUM(coalesce(total_contracts, 0)) AS BIGINT) AS contracts
    FROM bo_pnl WHERE year_month >= DATE '2022-01-01' AND display_name IS NOT NULL GROUP BY 1, 2
), asset_rate AS (
    SELECT asset, date, wins, contracts, CASE WHEN wc = 0 THEN NULL ELSE CAST((2 * ww * 100 + wc) // (2 * wc) AS DOUBLE) / 100 END AS risk_factor
    FROM (SELECT *, SUM(wins) OVER w AS ww, SUM(contracts) OVER w AS wc FROM asset_daily
          WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW))
),
tr AS (
    SELECT t.trade_date AS date, t.binary_user_id, t.platform, t.asset, t.asset_type,
           coalesce(t.number_of_trades, 0) AS n, round(coalesce(t.closed_pnl_usd, 0), 0) AS pnl,
           coalesce(r.risk_factor, 0) AS risk
    FROM trades t LEFT JOIN asset_rate r ON r.asset = t.asset AND r.date = t.trade_date
    WHERE t.trade_date >= DATE '2022-01-01'
),
trade_act AS (
    SELECT date, binary_user_id, platform, CAST(SUM(n) AS BIGINT) AS action_count, CAST(SUM(pnl) AS DECIMAL(38,4)) AS value,
           CAST(MAX(risk) AS DOUBLE) AS action_suspiciency
    FROM tr GROUP BY 1, 2, 3
),
proc_daily AS (
    SELECT transaction_date AS date, CASE WHEN contains(pp, 'CardPay') THEN 'CardPay' WHEN contains(pp, 'Acquired') THEN 'Acquired' WHEN contains(pp, 'VirtualPay') THEN 'VirtualPay' WHEN contains(pp, 'Ecommpay') THEN 'Ecommpay' WHEN contains(pp, 'ISignThis') THEN 'ISignThis' WHEN contains(pp, 'DCash') THEN 'DCash' WHEN contains(pp, 'Apexx') THEN 'Apexx' WHEN contains(pp, 'Fiserv') THEN 'Fiserv' ELSE 'PreAuth' END AS payment_processor_group,
           nullif(regexp_extract(pp, '([A-Za-z0-9_]+)$', 1), '') AS payment_processor,
           CAST(COUNT(*) FILTER (WHERE Approved = 'Y') AS BIGINT) AS approved_count,
           CAST(COUNT(TraceID) AS BIGINT) AS all_count
    FROM cashier WHERE transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31' GROUP BY 1, 2, 3
),
proc_success AS (
    SELECT date, payment_processor_group, payment_processor, CAST(a AS BIGINT) AS approved, CAST(n AS BIGINT) AS all_transactions,
           CASE WHEN n = 0 THEN NULL ELSE CAST((2 * a * 100 + n) // (2 * n) AS DOUBLE) / 100 END AS success_rate
    FROM (SELECT *, SUM(approved_count) OVER w AS a, SUM(all_count) OVER w AS n FROM proc_daily
          WINDOW w AS (PARTITION BY payment_processor ORDER BY date, payment_processor_group ROWS BETWEEN 30 PRECEDING AND CURRENT ROW))
),
proc_lookup AS (
    SELECT s.date, s.payment_processor_group, s.payment_processor, s.success_rate,
           CAST(coalesce(rk.risk_rank, 1) AS BIGINT) AS risk_rank, coalesce(rk.level_rank, 'low') AS level_rank
    FROM proc_success s LEFT JOIN processor_risk rk
      ON s.payment_processor = rk.payment_processor AND s.date BETWEEN rk.date_risk_start AND rk.date_risk_end
),
pay AS (
    SELECT CAST(timezone('UTC', transaction_time) AS DATE) AS date, binary_user_id,
           CASE source_id WHEN 1 THEN 'web' WHEN 2 THEN 'mobile_app' WHEN 3 THEN 'Multipliers'
                          WHEN 4 THEN 'desktop' WHEN 5 THEN 'partner_api' ELSE 'others' END AS platform,
           CASE WHEN category IN ('Client Deposit', 'Payment Agent Deposit') THEN 'deposit' ELSE 'withdrawal' END AS action,
           amount_usd, currency_code, payment_processor
    FROM payments
    WHERE category IN ('Client Deposit', 'Payment Agent Deposit', 'Client Withdrawal', 'Payment Agent Withdrawal')
      AND transaction_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
),
payr AS (
    SELECT pay.*, lk.risk_rank FROM pay
    LEFT JOIN proc_lookup lk ON lk.payment_processor = pay.payment_processor AND lk.date = pay.date
),
pay_act AS (
    SELECT date, binary_user_id, platform, CAST(COUNT(*) AS BIGINT) AS action_count,
           CAST(SUM(coalesce(amount_usd, 0)) AS DECIMAL(38,4)) AS value,
           CAST(MAX(coalesce(risk_rank, 1)) AS DOUBLE) AS action_suspiciency, action
    FROM payr GROUP BY date, binary_user_id, platform, action
),
narrow AS (
SELECT date, binary_user_id, platform, 'trade' AS action, action_count, value, action_suspiciency FROM trade_act
UNION ALL
SELECT date, binary_user_id, platform, action, action_count, value, action_suspiciency FROM pay_act
), days AS (
    SELECT binary_user_id, date, string_agg(DISTINCT action, '+' ORDER BY action) AS state
    FROM narrow WHERE binary_user_id IS NOT NULL GROUP BY 1, 2
), steps AS (
    SELECT binary_user_id, lag(state) OVER w AS from_state, state AS to_state, date - lag(date) OVER w AS gap
    FROM days WINDOW w AS (PARTITION BY binary_user_id ORDER BY date)
)
SELECT binary_user_id, from_state, to_state, CAST(COUNT(*) AS BIGINT) AS transitions, CAST(avg(gap) AS DOUBLE) AS mean_gap_days
FROM steps WHERE from_state IS NOT NULL GROUP BY 1, 2, 3
