-- User-days that withdrew at least 80% of the last 8 days' client deposits with little trading.
WITH up AS (
    SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_id) = 1
), cash AS (
    SELECT binary_user_id, CAST(timezone('UTC', transaction_time) AS DATE) AS date,
           SUM(CASE WHEN category = 'Client Deposit' THEN amount_usd ELSE 0 END) AS dep,
           -SUM(CASE WHEN category = 'Client Withdrawal' THEN amount_usd ELSE 0 END) AS wd
    FROM up
    WHERE category IN ('Client Deposit', 'Client Withdrawal') AND binary_user_id IS NOT NULL AND amount_usd IS NOT NULL
    GROUP BY 1, 2
), bo AS (
    SELECT binary_user_id, sell_txn_date AS date, SUM(sum_buy_price_usd) AS turnover
    FROM bo_pnl WHERE binary_user_id IS NOT NULL GROUP BY 1, 2
), mt5 AS (
    SELECT a.binary_user_id, d.deal_date AS date, SUM(d.count_deals) AS deals
    FROM mt5_deals d JOIN mt5_accounts a ON a.login = d.login
    WHERE a.binary_user_id IS NOT NULL GROUP BY 1, 2
), days AS (
    SELECT binary_user_id, date, coalesce(SUM(dep), 0) AS dep, coalesce(SUM(wd), 0) AS wd,
           coalesce(SUM(turnover), 0) AS turnover, coalesce(SUM(deals), 0) AS deals
    FROM (
        SELECT binary_user_id, date, dep, wd, NULL AS turnover, NULL AS deals FROM cash
        UNION ALL SELECT binary_user_id, date, NULL, NULL, turnover, NULL FROM bo
        UNION ALL SELECT binary_user_id, date, NULL, NULL, NULL, deals FROM mt5
    ) GROUP BY 1, 2
), framed AS (
    SELECT binary_user_id, date, wd,
           SUM(dep) OVER w AS dep_w, SUM(wd) OVER w AS wd_w, SUM(turnover) OVER w AS turnover_w, SUM(deals) OVER w AS deals_w
    FROM days
    WINDOW w AS (PARTITION BY binary_user_id ORDER BY date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)
)
SELECT binary_user_id, date,
       CAST(dep_w AS DECIMAL(38,4)) AS deposit_usd, CAST(wd_w AS DECIMAL(38,4)) AS withdrawal_usd,
       CAST(turnover_w AS DECIMAL(38,4)) AS bo_turnover_usd,
       CAST(wd_w AS DOUBLE) / CAST(dep_w AS DOUBLE) AS withdrawn_share,
       CAST(turnover_w AS DOUBLE) / CAST(dep_w AS DOUBLE) AS turnover_share
FROM framed
WHERE wd > 0 AND dep_w > 0 AND CAST(wd_w AS DOUBLE) >= 0.8 * CAST(dep_w AS DOUBLE)
  AND CAST(turnover_w AS DOUBLE) < 0.1 * CAST(dep_w AS DOUBLE) AND deals_w = 0
