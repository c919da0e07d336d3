-- Per user, the lowest popularity among issuers its logins used; 1 when none.
WITH ci AS (
    SELECT a.residence, c.card_issuer, CAST(COUNT(*) AS BIGINT) AS cnt
    FROM cashier c JOIN accounts a ON a.loginid = c.PIN
    WHERE c.card_issuer IS NOT NULL AND a.residence IS NOT NULL GROUP BY 1, 2
), cip AS (
    SELECT residence, card_issuer, cnt, CASE WHEN SUM(cnt) OVER (PARTITION BY residence) = 0 THEN NULL ELSE CAST((2 * cnt * 100 + SUM(cnt) OVER (PARTITION BY residence)) // (2 * SUM(cnt) OVER (PARTITION BY residence)) AS DOUBLE) / 100 END AS card_issuer_popularity
    FROM ci
),
rar AS (
    SELECT a.binary_user_id, MIN(coalesce(cip.card_issuer_popularity, 1)) AS card_issuer_popularity
    FROM accounts a LEFT JOIN cashier c ON c.PIN = a.loginid
    LEFT JOIN cip ON cip.residence = a.residence AND cip.card_issuer = c.card_issuer
    GROUP BY 1
)
SELECT binary_user_id, card_issuer_popularity FROM rar
