-- Per second-platform login since 2022-06-01: closed PnL in USD, winning deals and deals.
WITH mt5_rows AS (
    SELECT m.binary_user_id, d.login, d.deal_date AS date, d.entry, d.sum_profit, d.sum_storage, d.count_win_deals, d.count_deals, r.rate
    FROM mt5_deals d JOIN mt5_accounts m ON m.login = d.login
    LEFT JOIN fx_rates r ON r.rate_date = d.deal_date - 1 AND r.source_currency = m.currency AND r.target_currency = 'USD'
    WHERE d.deal_date >= DATE '2022-06-01'
)
SELECT login, any_value(binary_user_id) AS binary_user_id, CAST(coalesce(round(SUM(CASE WHEN entry IN ('out', 'out_by') THEN (sum_profit + sum_storage) * rate ELSE 0 END), 4), 0) AS DECIMAL(38,4)) AS mt5_pnl_usd,
       CAST(SUM(count_win_deals) AS BIGINT) AS mt5_win_count, CAST(SUM(count_deals) AS BIGINT) AS mt5_number_of_trades
FROM mt5_rows GROUP BY login
