-- Per user, money exchanged since 2022-01-01 with flagged users.
WITH tokens AS (
    SELECT DISTINCT tok AS t
    FROM (SELECT unnest(regexp_extract_all(loginid, '[^, \t\n\r\f]+')) AS tok FROM watchlists)
),
flagged AS (
SELECT a.binary_user_id FROM tokens JOIN accounts a ON a.loginid = tokens.t
WHERE regexp_matches(tokens.t, '(CR|MX|MLT|MF)[0-9]')
UNION
SELECT a.binary_user_id FROM tokens JOIN accounts a ON a.email = tokens.t
WHERE contains(tokens.t, '@')
UNION
SELECT p.binary_user_id FROM tokens JOIN profiles p ON CAST(p.binary_user_id AS VARCHAR) = tokens.t
WHERE regexp_full_match(tokens.t, '[0-9]{7,8}')
),
t AS (
    SELECT from_binary_user_id AS f, to_binary_user_id AS r, amount_usd, transaction_time AS ts FROM transfers
    WHERE transaction_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND from_binary_user_id IS NOT NULL AND to_binary_user_id IS NOT NULL
), fl AS (
    SELECT DISTINCT binary_user_id FROM flagged WHERE binary_user_id IS NOT NULL
), sides AS (
    SELECT r AS u, f AS peer, 'from' AS dir, amount_usd FROM t WHERE f <> r
    UNION ALL
    SELECT f AS u, r AS peer, 'to' AS dir, amount_usd FROM t WHERE f <> r
), hits AS (
    SELECT sides.* FROM sides JOIN fl ON fl.binary_user_id = sides.peer
)
SELECT u AS binary_user_id, u IN (SELECT binary_user_id FROM fl) AS is_flagged,
       CAST(coalesce(SUM(amount_usd) FILTER (WHERE dir = 'from'), 0) AS DECIMAL(38,4)) AS amount_from_flagged,
       CAST(coalesce(SUM(amount_usd) FILTER (WHERE dir = 'to'), 0) AS DECIMAL(38,4)) AS amount_to_flagged,
       CAST(COUNT(*) AS BIGINT) AS transfers, CAST(COUNT(DISTINCT peer) AS BIGINT) AS flagged_peers
FROM hits GROUP BY 1
