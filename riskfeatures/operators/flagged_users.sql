-- Users reached through an account login, an account email or a plain numeric user id.
WITH tokens AS (
    SELECT DISTINCT tok AS t
    FROM (SELECT unnest(regexp_extract_all(loginid, '[^, \t\n\r\f]+')) AS tok FROM watchlists)
)
SELECT a.binary_user_id FROM tokens JOIN accounts a ON a.loginid = tokens.t
WHERE regexp_matches(tokens.t, '(CR|MX|MLT|MF)[0-9]')
UNION
SELECT a.binary_user_id FROM tokens JOIN accounts a ON a.email = tokens.t
WHERE contains(tokens.t, '@')
UNION
SELECT p.binary_user_id FROM tokens JOIN profiles p ON CAST(p.binary_user_id AS VARCHAR) = tokens.t
WHERE regexp_full_match(tokens.t, '[0-9]{7,8}')
