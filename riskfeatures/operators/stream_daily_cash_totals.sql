-- Client deposit and withdrawal totals per user and UTC day, each payment id once.
WITH up AS (
    SELECT * FROM payments WHERE category IN ('Client Deposit', 'Client Withdrawal')
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_id) = 1
)
SELECT binary_user_id, CAST(timezone('UTC', transaction_time) AS DATE) AS date,
       CAST(coalesce(SUM(amount_usd) FILTER (WHERE category = 'Client Deposit'), 0) AS DECIMAL(38,4)) AS deposit_usd,
       CAST(coalesce(-SUM(amount_usd) FILTER (WHERE category = 'Client Withdrawal'), 0) AS DECIMAL(38,4)) AS withdrawal_usd,
       CAST(COUNT(*) FILTER (WHERE category = 'Client Deposit') AS BIGINT) AS deposit_count,
       CAST(COUNT(*) FILTER (WHERE category = 'Client Withdrawal') AS BIGINT) AS withdrawal_count
FROM up GROUP BY 1, 2
