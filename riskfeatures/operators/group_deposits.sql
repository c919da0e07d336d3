-- Ten-minute processor buckets in which at least five distinct users deposit.
WITH up AS (
    SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_id) = 1
)
SELECT payment_processor, to_timestamp(floor(epoch(transaction_time) / 600) * 600) AS bucket_start,
       CAST(COUNT(DISTINCT binary_user_id) AS BIGINT) AS users, CAST(COUNT(*) AS BIGINT) AS deposits,
       CAST(SUM(amount_usd) AS DECIMAL(38,4)) AS deposit_usd
FROM up
WHERE category = 'Client Deposit' AND binary_user_id IS NOT NULL AND payment_processor IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT binary_user_id) >= 5
