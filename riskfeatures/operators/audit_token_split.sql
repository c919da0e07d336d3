-- Every raw watch-list cell beside its token array (NULL cell gives a NULL array).
SELECT list_name, loginid,
       CASE WHEN loginid IS NULL THEN NULL ELSE regexp_extract_all(loginid, '[^, \t\n\r\f]+') END AS tokens
FROM watchlists
