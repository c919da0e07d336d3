-- Per non-NULL user: second-platform logins and the first registration (NULL if any is unknown).
SELECT binary_user_id, CAST(COUNT(*) AS BIGINT) AS count_real_mt5_login,
       CASE WHEN COUNT(registration_ts) = COUNT(*) THEN MIN(registration_ts) END AS first_real_mt5_registration_ts
FROM mt5_accounts WHERE binary_user_id IS NOT NULL GROUP BY 1
