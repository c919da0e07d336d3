-- Share of a residence's profiles per email domain, rounded half away from zero to 5 decimals.
WITH dom AS (
    SELECT residence, CASE WHEN strpos(email, '@') > 0 THEN nullif(substr(email, strpos(email, '@') + 1), '') END AS domain,
           COUNT(*) AS cnt
    FROM profiles WHERE residence IS NOT NULL GROUP BY 1, 2
)
SELECT residence, domain,
       CAST((2 * cnt * 100000 + SUM(cnt) OVER (PARTITION BY residence)) // (2 * SUM(cnt) OVER (PARTITION BY residence)) AS DOUBLE) / 100000 AS domain_popularity
FROM dom
