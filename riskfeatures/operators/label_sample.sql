-- Flagged users labelled 1; drawn, recent, unflagged profiles labelled 0.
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
drawn AS (
    SELECT binary_user_id FROM profiles
    WHERE user_date.joined >= DATE '2022-01-01'
      AND ('0x' || substr(md5('42:' || CAST(binary_user_id AS VARCHAR)), 1, 8))::UBIGINT < 0.05 * 4294967296
      AND binary_user_id NOT IN (SELECT binary_user_id FROM flagged WHERE binary_user_id IS NOT NULL)
)
SELECT binary_user_id, CAST(1 AS BIGINT) AS label FROM flagged
UNION ALL
SELECT binary_user_id, CAST(0 AS BIGINT) AS label FROM drawn
