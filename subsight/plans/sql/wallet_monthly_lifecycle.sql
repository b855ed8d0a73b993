-- Wallet creations and cancellations (by billing expiry on the 26th) per month of 2025.
WITH d AS (SELECT DISTINCT * FROM wallet_subscribers),
p AS (
  SELECT status,
         CAST(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d') AS DATE) AS s_day,
         CAST(try_strptime(substr(last_charge_date, 1, 10), '%Y-%m-%d') AS DATE) AS l_day
  FROM d
), k AS (
  SELECT 'created' AS kind, CAST(date_trunc('month', s_day) AS DATE) AS month FROM p WHERE s_day IS NOT NULL
  UNION ALL
  SELECT 'cancelled', CAST(date_trunc('month', CASE WHEN day(l_day) >= 26 THEN l_day + INTERVAL 1 MONTH ELSE l_day END) AS DATE)
  FROM p WHERE status = 'cancelled' AND l_day IS NOT NULL
), m AS (
  SELECT month,
         CAST(count(*) FILTER (WHERE kind = 'created') AS BIGINT) AS creations_count,
         CAST(count(*) FILTER (WHERE kind = 'cancelled') AS BIGINT) AS cancelations_count
  FROM k WHERE year(month) = 2025 GROUP BY 1
)
SELECT month, creations_count, cancelations_count, creations_count - cancelations_count AS net_subscriptions
FROM m WHERE creations_count > 0
