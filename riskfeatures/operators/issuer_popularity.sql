-- Each card issuer's share of its residence's attempts and the issuer risk.
WITH ci AS (
    SELECT a.residence, c.card_issuer, CAST(COUNT(*) AS BIGINT) AS cnt
    FROM cashier c JOIN accounts a ON a.loginid = c.PIN
    WHERE c.card_issuer IS NOT NULL AND a.residence IS NOT NULL GROUP BY 1, 2
), cip AS (
    SELECT residence, card_issuer, cnt, CASE WHEN SUM(cnt) OVER (PARTITION BY residence) = 0 THEN NULL ELSE CAST((2 * cnt * 100 + SUM(cnt) OVER (PARTITION BY residence)) // (2 * SUM(cnt) OVER (PARTITION BY residence)) AS DOUBLE) / 100 END AS card_issuer_popularity
    FROM ci
)
SELECT residence, card_issuer, cnt, card_issuer_popularity, 1 - card_issuer_popularity AS card_issuer_risk FROM cip
