-- Rows read, distinct rows kept and duplicates dropped.
SELECT CAST(count(*) AS BIGINT) AS rows_read, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM wallet_subscribers)) AS BIGINT) AS rows_kept,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wallet_subscribers)) AS BIGINT) AS duplicate_rows
FROM wallet_subscribers
