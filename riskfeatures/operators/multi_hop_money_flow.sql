-- Users reached by money from flagged users through up to three time-ordered transfers within 7 days each.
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
), h1 AS (
    SELECT DISTINCT t.f AS s, t.r AS n, t.ts FROM t JOIN flagged ON flagged.binary_user_id = t.f
), h2 AS (
    SELECT DISTINCT h1.s, t.r AS n, t.ts FROM h1 JOIN t ON t.f = h1.n AND t.ts >= h1.ts AND t.ts <= h1.ts + INTERVAL 168 HOURS
), h3 AS (
    SELECT DISTINCT h2.s, t.r AS n, t.ts FROM h2 JOIN t ON t.f = h2.n AND t.ts >= h2.ts AND t.ts <= h2.ts + INTERVAL 168 HOURS
), reached AS (
    SELECT s, n, ts, 1 AS hops FROM h1 UNION ALL SELECT s, n, ts, 2 FROM h2 UNION ALL SELECT s, n, ts, 3 FROM h3
)
SELECT s AS source_user, n AS binary_user_id, CAST(min(hops) AS INTEGER) AS hops, min(ts) AS earliest_arrival
FROM reached WHERE n <> s GROUP BY 1, 2
