-- Distinct cancelled wallet subscriber rows per month of the billing expiry after the last charge.
WITH d AS (SELECT DISTINCT * FROM wallet_subscribers),
p AS (SELECT CAST(try_strptime(substr(last_charge_date, 1, 10), '%Y-%m-%d') AS DATE) AS l_day FROM d WHERE status = 'cancelled')
SELECT CAST(date_trunc('month', CASE WHEN day(l_day) >= 26 THEN l_day + INTERVAL 1 MONTH ELSE l_day END) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS cancelations_count
FROM p WHERE l_day IS NOT NULL GROUP BY 1
