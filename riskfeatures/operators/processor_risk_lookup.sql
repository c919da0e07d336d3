-- Processor-day rows with every risk interval valid that day.
WITH proc_daily AS (
    SELECT transaction_date AS date, CASE WHEN contains(pp, 'CardPay') THEN 'CardPay' WHEN contains(pp, 'Acquired') THEN 'Acquired' WHEN contains(pp, 'VirtualPay') THEN 'VirtualPay' WHEN contains(pp, 'Ecommpay') THEN 'Ecommpay' WHEN contains(pp, 'ISignThis') THEN 'ISignThis' WHEN contains(pp, 'DCash') THEN 'DCash' WHEN contains(pp, 'Apexx') THEN 'Apexx' WHEN contains(pp, 'Fiserv') THEN 'Fiserv' ELSE 'PreAuth' END AS payment_processor_group,
           nullif(regexp_extract(pp, '([A-Za-z0-9_]+)$', 1), '') AS payment_processor,
           CAST(COUNT(*) FILTER (WHERE Approved = 'Y') AS BIGINT) AS approved_count,
           CAST(COUNT(TraceID) AS BIGINT) AS all_count
    FROM cashier WHERE transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31' GROUP BY 1, 2, 3
),
proc_success AS (
    SELECT date, payment_processor_group, payment_processor, CAST(a AS BIGINT) AS approved, CAST(n AS BIGINT) AS all_transactions,
           CASE WHEN n = 0 THEN NULL ELSE CAST((2 * a * 100 + n) // (2 * n) AS DOUBLE) / 100 END AS success_rate
    FROM (SELECT *, SUM(approved_count) OVER w AS a, SUM(all_count) OVER w AS n FROM proc_daily
          WINDOW w AS (PARTITION BY payment_processor ORDER BY date, payment_processor_group ROWS BETWEEN 30 PRECEDING AND CURRENT ROW))
),
proc_lookup AS (
    SELECT s.date, s.payment_processor_group, s.payment_processor, s.success_rate,
           CAST(coalesce(rk.risk_rank, 1) AS BIGINT) AS risk_rank, coalesce(rk.level_rank, 'low') AS level_rank
    FROM proc_success s LEFT JOIN processor_risk rk
      ON s.payment_processor = rk.payment_processor AND s.date BETWEEN rk.date_risk_start AND rk.date_risk_end
)
SELECT * FROM proc_lookup
