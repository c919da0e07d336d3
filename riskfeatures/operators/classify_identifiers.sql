-- Each distinct token with three independent tests.
WITH tokens AS (
    SELECT DISTINCT tok AS loginid
    FROM (SELECT unnest(regexp_extract_all(loginid, '[^, \t\n\r\f]+')) AS tok FROM watchlists)
)
SELECT loginid,
       regexp_matches(loginid, '(CR|MX|MLT|MF)[0-9]') AS is_login,
       contains(loginid, '@') AS is_email,
       regexp_full_match(loginid, '[0-9]{7,8}') AS is_user_id
FROM tokens
