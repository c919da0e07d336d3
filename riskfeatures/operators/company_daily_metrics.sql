-- Company-wide numbers per calendar day; empty days 0.
WITH up AS (
    SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_id) = 1
), cash AS (
    SELECT CAST(timezone('UTC', transaction_time) AS DATE) AS date, binary_user_id, category, amount_usd FROM up
    WHERE category IN ('Client Deposit', 'Client Withdrawal')
), bounds AS (
    SELECT min(d) AS lo, max(d) AS hi FROM (
        SELECT trade_date AS d FROM trades UNION ALL SELECT sell_txn_date FROM bo_pnl UNION ALL SELECT deal_date FROM mt5_deals
        UNION ALL SELECT CAST(timezone('UTC', transaction_time) AS DATE) FROM payments UNION ALL SELECT CAST(timezone('UTC', transaction_time) AS DATE) FROM transfers)
), spine AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), traders AS (
    SELECT trade_date AS date, COUNT(DISTINCT binary_user_id) AS active_traders FROM trades GROUP BY 1
), bo AS (
    SELECT sell_txn_date AS date, SUM(sum_buy_price_usd) AS turnover, -SUM(sum_buy_price_usd_minus_sell_price_usd) AS pnl,
           SUM(client_win_count) AS wins, SUM(total_contracts) AS contracts
    FROM bo_pnl GROUP BY 1
), mt5 AS (
    SELECT deal_date AS date, SUM(count_deals) AS deals FROM mt5_deals GROUP BY 1
), cash_d AS (
    SELECT date, COUNT(*) FILTER (WHERE category = 'Client Deposit') AS dc, SUM(amount_usd) FILTER (WHERE category = 'Client Deposit') AS du,
           COUNT(*) FILTER (WHERE category = 'Client Withdrawal') AS wc, -SUM(amount_usd) FILTER (WHERE category = 'Client Withdrawal') AS wu
    FROM cash GROUP BY 1
), firsts AS (
    SELECT date, COUNT(*) AS n FROM (
        SELECT binary_user_id, min(date) AS date FROM cash WHERE category = 'Client Deposit' AND binary_user_id IS NOT NULL GROUP BY 1)
    GROUP BY 1
), p2p AS (
    SELECT CAST(timezone('UTC', transaction_time) AS DATE) AS date, COUNT(*) AS n, SUM(amount_usd) AS usd FROM transfers GROUP BY 1
), company AS (
    SELECT s.date,
           CAST(coalesce(tr.active_traders, 0) AS BIGINT) AS active_traders,
           CAST(coalesce(bo.turnover, 0) AS DECIMAL(38,4)) AS bo_turnover_usd,
           CAST(coalesce(bo.pnl, 0) AS DECIMAL(38,4)) AS bo_client_pnl_usd,
           CASE WHEN coalesce(bo.contracts, 0) = 0 THEN NULL ELSE CAST(bo.wins AS DOUBLE) / CAST(bo.contracts AS DOUBLE) END AS bo_win_rate,
           CAST(coalesce(mt5.deals, 0) AS BIGINT) AS mt5_deals,
           CAST(coalesce(c.dc, 0) AS BIGINT) AS deposit_count,
           CAST(coalesce(c.du, 0) AS DECIMAL(38,4)) AS deposit_usd,
           CAST(coalesce(c.wc, 0) AS BIGINT) AS withdrawal_count,
           CAST(coalesce(c.wu, 0) AS DECIMAL(38,4)) AS withdrawal_usd,
           CAST(coalesce(f.n, 0) AS BIGINT) AS new_depositors,
           CAST(coalesce(p.n, 0) AS BIGINT) AS p2p_count,
           CAST(coalesce(p.usd, 0) AS DECIMAL(38,4)) AS p2p_usd
    FROM spine s
    LEFT JOIN traders tr ON tr.date = s.date LEFT JOIN bo ON bo.date = s.date LEFT JOIN mt5 ON mt5.date = s.date
    LEFT JOIN cash_d c ON c.date = s.date LEFT JOIN firsts f ON f.date = s.date LEFT JOIN p2p p ON p.date = s.date
)
SELECT * FROM company
