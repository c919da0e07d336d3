-- Per day, the ten largest depositors and withdrawers with their share of the day's side total.
WITH up AS (
    SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_id) = 1
), per_user AS (
    SELECT CAST(timezone('UTC', transaction_time) AS DATE) AS date, binary_user_id,
           SUM(amount_usd) FILTER (WHERE category = 'Client Deposit') AS dep,
           -SUM(amount_usd) FILTER (WHERE category = 'Client Withdrawal') AS wd
    FROM up WHERE category IN ('Client Deposit', 'Client Withdrawal') AND binary_user_id IS NOT NULL AND amount_usd IS NOT NULL
    GROUP BY 1, 2
), sides AS (
    SELECT date, 'depositor' AS side, binary_user_id, dep AS amount_usd FROM per_user WHERE dep IS NOT NULL
    UNION ALL
    SELECT date, 'withdrawer', binary_user_id, wd FROM per_user WHERE wd IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, side ORDER BY amount_usd DESC, binary_user_id) AS rank,
           SUM(amount_usd) OVER (PARTITION BY date, side) AS total
    FROM sides
)
SELECT date, side, CAST(rank AS INTEGER) AS rank, binary_user_id, CAST(amount_usd AS DECIMAL(38,4)) AS amount_usd,
       CAST(amount_usd AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM ranked WHERE rank <= 10
