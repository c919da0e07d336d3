-- Approved and processed card attempts per day, family and processor.
WITH proc_daily AS (
    SELECT transaction_date AS date, CASE WHEN contains(pp, 'CardPay') THEN 'CardPay' WHEN contains(pp, 'Acquired') THEN 'Acquired' WHEN contains(pp, 'VirtualPay') THEN 'VirtualPay' WHEN contains(pp, 'Ecommpay') THEN 'Ecommpay' WHEN contains(pp, 'ISignThis') THEN 'ISignThis' WHEN contains(pp, 'DCash') THEN 'DCash' WHEN contains(pp, 'Apexx') THEN 'Apexx' WHEN contains(pp, 'Fiserv') THEN 'Fiserv' ELSE 'PreAuth' END AS payment_processor_group,
           nullif(regexp_extract(pp, '([A-Za-z0-9_]+)$', 1), '') AS payment_processor,
           CAST(COUNT(*) FILTER (WHERE Approved = 'Y') AS BIGINT) AS approved_count,
           CAST(COUNT(TraceID) AS BIGINT) AS all_count
    FROM cashier WHERE transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31' GROUP BY 1, 2, 3
)
SELECT * FROM proc_daily
