-- Distinct tokens: maximal runs of characters other than comma, space, tab, LF, CR, FF.
SELECT DISTINCT tok AS loginid
FROM (SELECT unnest(regexp_extract_all(loginid, '[^, \t\n\r\f]+')) AS tok FROM watchlists)
