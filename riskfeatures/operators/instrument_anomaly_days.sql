-- Options asset-days whose turnover, contracts, client PnL or traders are unusual for the asset.
WITH daily AS (
    SELECT display_name AS asset, sell_txn_date AS date,
           CAST(SUM(coalesce(sum_buy_price_usd, 0)) AS DOUBLE) AS turnover,
           CAST(SUM(coalesce(total_contracts, 0)) AS DOUBLE) AS contracts,
           CAST(-SUM(coalesce(sum_buy_price_usd_minus_sell_price_usd, 0)) AS DOUBLE) AS client_pnl,
           CAST(COUNT(DISTINCT binary_user_id) AS DOUBLE) AS traders
    FROM bo_pnl WHERE display_name IS NOT NULL GROUP BY 1, 2
), long AS (
    SELECT asset, date, 'turnover' AS metric, turnover AS value FROM daily
    UNION ALL SELECT asset, date, 'contracts', contracts FROM daily
    UNION ALL SELECT asset, date, 'client_pnl', client_pnl FROM daily
    UNION ALL SELECT asset, date, 'traders', traders FROM daily
), scored AS (
    SELECT asset, date, metric, value,
           coalesce(SUM(value) OVER w, 0) / 30 AS baseline_mean,
           sqrt(greatest(coalesce(SUM(value * value) OVER w, 0) / 30 - (coalesce(SUM(value) OVER w, 0) / 30) * (coalesce(SUM(value) OVER w, 0) / 30), 0)) AS baseline_std
    FROM long
    WINDOW w AS (PARTITION BY asset, metric ORDER BY date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT asset, date, metric, value, baseline_mean, baseline_std, (value - baseline_mean) / baseline_std AS z
FROM scored WHERE date >= DATE '2022-01-01' AND baseline_std > 0 AND abs((value - baseline_mean) / baseline_std) > 3
