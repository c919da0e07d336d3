-- User-days whose client deposits exceed three times the median top daily deposit of the previous 30 days.
WITH up AS (
    SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_id) = 1
), user_days AS (
    SELECT CAST(timezone('UTC', transaction_time) AS DATE) AS date, binary_user_id, SUM(amount_usd) AS deposit_usd FROM up
    WHERE category = 'Client Deposit' AND binary_user_id IS NOT NULL AND amount_usd IS NOT NULL GROUP BY 1, 2
), tops AS (
    SELECT date, max(deposit_usd) AS top FROM user_days GROUP BY 1
), baseline AS (
    SELECT d.date, median(CAST(t.top AS DOUBLE)) AS baseline
    FROM (SELECT DISTINCT date FROM user_days) d JOIN tops t ON t.date BETWEEN d.date - 30 AND d.date - 1
    GROUP BY 1
)
SELECT u.date, u.binary_user_id, CAST(u.deposit_usd AS DECIMAL(38,4)) AS deposit_usd, b.baseline,
       CAST(u.deposit_usd AS DOUBLE) / b.baseline AS ratio
FROM user_days u JOIN baseline b ON b.date = u.date
WHERE u.date >= DATE '2021-11-01' AND b.baseline > 0 AND CAST(u.deposit_usd AS DOUBLE) > 3 * b.baseline
