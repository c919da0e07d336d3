-- Second-platform PnL per user-day with the latest USD rate on or before the previous day.
WITH rates AS (
    SELECT source_currency AS currency, rate_date, MAX(rate) AS rate FROM fx_rates WHERE target_currency = 'USD' GROUP BY 1, 2
), deals AS (
    SELECT m.binary_user_id, d.deal_date, d.deal_date - 1 AS rate_day, m.currency, d.entry, d.sum_profit, d.sum_storage,
           d.count_win_deals, d.count_deals
    FROM mt5_deals d JOIN mt5_accounts m ON m.login = d.login
    WHERE d.deal_date >= DATE '2022-01-01' AND d.deal_date < DATE '2022-07-01'
), mt5_rows AS (
    SELECT deals.*, r.rate FROM deals ASOF LEFT JOIN rates r ON deals.currency = r.currency AND deals.rate_day >= r.rate_date
)
SELECT binary_user_id, deal_date AS date, CAST(round(SUM(CASE WHEN entry IN ('out', 'out_by') THEN (sum_profit + sum_storage) * rate ELSE 0 END), 4) AS DECIMAL(38,4)) AS mt5_pnl_usd,
       CAST(SUM(count_win_deals) AS BIGINT) AS mt5_win_count, CAST(SUM(count_deals) AS BIGINT) AS mt5_contract_count
FROM mt5_rows GROUP BY 1, 2
