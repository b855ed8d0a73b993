-- Business net change per month, a missing kind counting 0.
WITH b AS (
  SELECT status,
         CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) AS c_day,
         CAST(try_strptime(substr(ended_at, 1, 10), '%Y-%m-%d') AS DATE) AS e_day
  FROM business_subscriptions
), k AS (
  SELECT 'created' AS kind, c_day AS day FROM b
  UNION ALL SELECT 'cancelled', e_day FROM b WHERE status = 'canceled'
  UNION ALL SELECT 'incomplete', e_day FROM b WHERE status = 'incomplete_expired'
), m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month,
         CAST(count(*) FILTER (WHERE kind = 'created') AS BIGINT) AS created,
         CAST(count(*) FILTER (WHERE kind = 'cancelled') AS BIGINT) AS cancelled,
         CAST(count(*) FILTER (WHERE kind = 'incomplete') AS BIGINT) AS incomplete
  FROM k WHERE day >= DATE '2025-01-01' GROUP BY 1
)
SELECT month, created, cancelled, incomplete, created - cancelled - incomplete AS net FROM m
