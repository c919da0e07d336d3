-- Trade count, whole-number PnL and highest asset risk per day, user and platform.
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
)
SELECT * FROM trade_act
