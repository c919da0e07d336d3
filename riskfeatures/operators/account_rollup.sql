-- Per non-NULL user: logins, crypto / fiat / currency-less counts and the birthday-signup flag.
SELECT binary_user_id,
       CAST(COUNT(*) AS BIGINT) AS login_count,
       CAST(COUNT(*) FILTER (WHERE currency_code IN ('BTC','ETH','ETC','LTC','BCH','IDK','UST','USB','DAI','PAX','BUSD','EURS','SAI','TUSD','USDC','USDK','eUSDT')) AS BIGINT) AS crypto_count,
       CAST(COUNT(*) FILTER (WHERE currency_code IS NOT NULL AND currency_code NOT IN ('BTC','ETH','ETC','LTC','BCH','IDK','UST','USB','DAI','PAX','BUSD','EURS','SAI','TUSD','USDC','USDK','eUSDT')) AS BIGINT) AS fiat_count,
       CAST(COUNT(*) FILTER (WHERE currency_code IS NULL) AS BIGINT) AS null_currency_count,
       CAST(MAX(CASE WHEN month(date_joined) = month(date_of_birth) AND day(date_joined) = day(date_of_birth) THEN 1 ELSE 0 END) AS BIGINT) AS same_joined_birth
FROM accounts WHERE binary_user_id IS NOT NULL GROUP BY 1
