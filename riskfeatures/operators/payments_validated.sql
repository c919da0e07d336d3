-- Payments passing every check, one row per payment id.
WITH up AS (
    SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_id) = 1
)
SELECT payment_id, binary_user_id, transaction_time, category, amount_usd, currency_code, payment_processor, source_id
FROM up
WHERE binary_user_id IS NOT NULL
  AND category IN ('Client Deposit', 'Client Withdrawal', 'Payment Agent Deposit', 'Payment Agent Withdrawal', 'Transfer', 'Bonus', 'Adjustment')
  AND amount_usd IS NOT NULL
  AND NOT (category IN ('Client Deposit', 'Payment Agent Deposit') AND amount_usd < 0)
  AND NOT (category IN ('Client Withdrawal', 'Payment Agent Withdrawal') AND amount_usd > 0)
