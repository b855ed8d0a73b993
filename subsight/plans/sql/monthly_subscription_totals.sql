-- Seven monthly series (consumer events in 2025, business rows since 2025-01-01, wallet rows of 2025) pivoted by month.
WITH ce AS (
  SELECT CAST(try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS DATE) AS day,
         CASE WHEN description IN ('new_subscription', 'subscription_already_created') THEN 'consumer_created'
              WHEN description = 'subscription_cancelled' THEN 'consumer_cancelled'
              WHEN description = 'subscription_incomplete_expired' THEN 'consumer_incomplete' END AS series
  FROM subscription_events
), c AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, series, count(*) AS n
  FROM ce WHERE series IS NOT NULL AND day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2
), b0 AS (
  SELECT status, CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) AS c_day,
         CAST(try_strptime(substr(ended_at, 1, 10), '%Y-%m-%d') AS DATE) AS e_day
  FROM business_subscriptions
), bk AS (
  SELECT 'business_created' AS series, c_day AS day FROM b0
  UNION ALL SELECT 'business_cancelled', e_day FROM b0 WHERE status = 'canceled'
  UNION ALL SELECT 'business_incomplete', e_day FROM b0 WHERE status = 'incomplete_expired'
), b AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, series, count(*) AS n FROM bk WHERE day >= DATE '2025-01-01' GROUP BY 1, 2
), wd AS (
  SELECT status, CAST(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d') AS DATE) AS s_day,
         CAST(try_strptime(substr(last_charge_date, 1, 10), '%Y-%m-%d') AS DATE) AS l_day
  FROM (SELECT DISTINCT * FROM wallet_subscribers)
), wk AS (
  SELECT 'wallet_created' AS series, CAST(date_trunc('month', s_day) AS DATE) AS month FROM wd WHERE s_day IS NOT NULL
  UNION ALL
  SELECT 'wallet_cancelled', CAST(date_trunc('month', CASE WHEN day(l_day) >= 26 THEN l_day + INTERVAL 1 MONTH ELSE l_day END) AS DATE)
  FROM wd WHERE status = 'cancelled' AND l_day IS NOT NULL
), wm AS (
  SELECT month, count(*) FILTER (WHERE series = 'wallet_created') AS cr, count(*) FILTER (WHERE series = 'wallet_cancelled') AS ca
  FROM wk WHERE year(month) = 2025 GROUP BY 1
), w AS (
  SELECT month, 'wallet_created' AS series, cr AS n FROM wm WHERE cr > 0
  UNION ALL SELECT month, 'wallet_cancelled', ca FROM wm WHERE cr > 0
), a AS (SELECT * FROM c UNION ALL SELECT * FROM b UNION ALL SELECT * FROM w),
p AS (
  SELECT month,
    CAST(coalesce(sum(n) FILTER (WHERE series = 'consumer_created'), 0) AS BIGINT) AS consumer_created,
    CAST(coalesce(sum(n) FILTER (WHERE series = 'consumer_cancelled'), 0) AS BIGINT) AS consumer_cancelled,
    CAST(coalesce(sum(n) FILTER (WHERE series = 'consumer_incomplete'), 0) AS BIGINT) AS consumer_incomplete,
    CAST(coalesce(sum(n) FILTER (WHERE series = 'business_created'), 0) AS BIGINT) AS business_created,
    CAST(coalesce(sum(n) FILTER (WHERE series = 'business_cancelled'), 0) AS BIGINT) AS business_cancelled,
    CAST(coalesce(sum(n) FILTER (WHERE series = 'business_incomplete'), 0) AS BIGINT) AS business_incomplete,
    CAST(coalesce(sum(n) FILTER (WHERE series = 'wallet_created'), 0) AS BIGINT) AS wallet_created,
    CAST(coalesce(sum(n) FILTER (WHERE series = 'wallet_cancelled'), 0) AS BIGINT) AS wallet_cancelled
  FROM a GROUP BY 1
)
SELECT *, consumer_created + business_created + wallet_created AS total_creations,
       consumer_cancelled + business_cancelled + wallet_cancelled AS total_cancellations,
       consumer_incomplete + business_incomplete AS total_incomplete,
       (consumer_created + business_created + wallet_created) - (consumer_cancelled + business_cancelled + wallet_cancelled)
         - (consumer_incomplete + business_incomplete) AS net_total
FROM p
