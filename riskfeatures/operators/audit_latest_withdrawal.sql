-- Latest last-withdrawal date among training-dataset users.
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
),
labels AS (
    SELECT binary_user_id, CAST(1 AS BIGINT) AS label FROM flagged
    UNION ALL
    SELECT binary_user_id, CAST(0 AS BIGINT) AS label FROM drawn
),
acc AS (
    SELECT binary_user_id, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE currency_code IN ('BTC','ETH','ETC','LTC','BCH','IDK','UST','USB','DAI','PAX','BUSD','EURS','SAI','TUSD','USDC','USDK','eUSDT')) AS crypto,
           COUNT(*) FILTER (WHERE currency_code IS NOT NULL AND currency_code NOT IN ('BTC','ETH','ETC','LTC','BCH','IDK','UST','USB','DAI','PAX','BUSD','EURS','SAI','TUSD','USDC','USDK','eUSDT')) AS fiat,
           MAX(CASE WHEN month(date_joined) = month(date_of_birth) AND day(date_joined) = day(date_of_birth) THEN 1 ELSE 0 END) AS sjb,
           MIN(date_of_birth) AS dob
    FROM accounts WHERE binary_user_id IS NOT NULL GROUP BY 1
), mt5 AS (
    SELECT binary_user_id, COUNT(*) AS n FROM mt5_accounts WHERE binary_user_id IS NOT NULL GROUP BY 1
), dom AS (
    SELECT residence, CASE WHEN strpos(email, '@') > 0 THEN nullif(substr(email, strpos(email, '@') + 1), '') END AS domain, COUNT(*) AS cnt
    FROM profiles WHERE residence IS NOT NULL GROUP BY 1, 2
), pop AS (
    SELECT residence, domain,
           CAST((2 * cnt * 100000 + SUM(cnt) OVER (PARTITION BY residence)) // (2 * SUM(cnt) OVER (PARTITION BY residence)) AS DOUBLE) / 100000 AS domain_popularity
    FROM dom
), features AS (
    SELECT p.binary_user_id, p.residence, p.user_date.joined AS date_joined, p.gender, p.email, pop.domain_popularity,
           CAST(CASE WHEN coalesce(p.email_verified, false) THEN 1 ELSE 0 END AS BIGINT) AS email_verified,
           CAST(CASE WHEN coalesce(p.has_social_signup, false) THEN 1 ELSE 0 END AS BIGINT) AS has_social_signup,
           CAST(CASE WHEN p.aff_status = 'affiliated' THEN 1 ELSE 0 END AS BIGINT) AS is_affiliated,
           CAST(CASE WHEN coalesce(p.isUser.PA, false) THEN 1 ELSE 0 END AS BIGINT) AS is_pa,
           CAST(CASE WHEN coalesce(p.isUser.Affiliate, false) THEN 1 ELSE 0 END AS BIGINT) AS is_affiliate,
           CAST(CASE WHEN p.user_date.first_trade IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS has_trade,
           CAST(CASE WHEN p.user_date.first_deposit IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS has_deposit,
           CAST(CASE WHEN p.user_date.first_withdrawal IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS has_withdrawal,
           CAST(coalesce(acc.n, 0) AS BIGINT) AS count_real_bo_accounts,
           CAST(coalesce(acc.n, 0) AS BIGINT) AS count_crypto_bo_accounts,
           CAST(coalesce(acc.n, 0) AS BIGINT) AS count_fiat_bo_accounts,
           CAST(coalesce(acc.sjb, 0) AS BIGINT) AS same_joined_birth,
           CAST(coalesce(mt5.n, 0) AS BIGINT) AS count_real_mt5_login,
           acc.dob
    FROM profiles p
    LEFT JOIN acc ON acc.binary_user_id = p.binary_user_id
    LEFT JOIN mt5 ON mt5.binary_user_id = p.binary_user_id
    LEFT JOIN pop ON pop.residence = p.residence AND pop.domain = CASE WHEN strpos(p.email, '@') > 0 THEN nullif(substr(p.email, strpos(p.email, '@') + 1), '') END
),
ds AS (
    SELECT features.binary_user_id, features.residence, features.date_joined, features.gender, features.email, features.domain_popularity, features.email_verified, features.has_social_signup, features.is_affiliated, features.is_pa, features.is_affiliate, features.has_trade, features.has_deposit, features.has_withdrawal, features.count_real_bo_accounts, features.count_crypto_bo_accounts, features.count_fiat_bo_accounts, features.same_joined_birth, features.count_real_mt5_login, labels.label
    FROM features JOIN labels ON labels.binary_user_id = features.binary_user_id
)
SELECT max(p.user_date.last_withdrawal) AS last_withdrawal FROM profiles p WHERE p.binary_user_id IN (SELECT binary_user_id FROM ds)
