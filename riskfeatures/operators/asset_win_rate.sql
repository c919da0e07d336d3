-- Client win rate per asset-day over the asset's last 31 active days.
WITH asset_daily AS (
    SELECT display_name AS asset, sell_txn_date AS date,
           CAST(SUM(coalesce(client_win_count, 0)) AS BIGINT) AS wins,
           CAST(SUM(coalesce(total_contracts, 0)) AS BIGINT) AS contracts
    FROM bo_pnl WHERE year_month >= DATE '2022-01-01' AND display_name IS NOT NULL GROUP BY 1, 2
), asset_rate AS (
    SELECT asset, date, wins, contracts, CASE WHEN wc = 0 THEN NULL ELSE CAST((2 * ww * 100 + wc) // (2 * wc) AS DOUBLE) / 100 END AS risk_factor
    FROM (SELECT *, SUM(wins) OVER w AS ww, SUM(contracts) OVER w AS wc FROM asset_daily
          WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW))
)
SELECT asset, date, wins, contracts, risk_factor FROM asset_rate
