-- Transfers, amount and first and last time per (sender, receiver) pair since 2022-01-01.
SELECT from_binary_user_id, to_binary_user_id,
       CAST(COUNT(*) AS BIGINT) AS transfers,
       CAST(SUM(amount_usd) AS DECIMAL(38,4)) AS amount_usd,
       MIN(transaction_time) AS first_time,
       MAX(transaction_time) AS last_time
FROM transfers
WHERE transaction_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
GROUP BY 1, 2
