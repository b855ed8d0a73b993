-- Distinct wallet subscriber rows per start month.
WITH d AS (SELECT DISTINCT * FROM wallet_subscribers),
p AS (SELECT CAST(date_trunc('month', CAST(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month FROM d)
SELECT month, CAST(count(*) AS BIGINT) AS creations_count FROM p WHERE month IS NOT NULL GROUP BY 1
