-- Business subscriptions created / cancelled / expired incomplete per month since 2025-01-01.
WITH b AS (
  SELECT status,
         CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) AS c_day,
         CAST(try_strptime(substr(ended_at, 1, 10), '%Y-%m-%d') AS DATE) AS e_day
  FROM business_subscriptions
), k AS (
  SELECT 'created' AS kind, c_day AS day FROM b
  UNION ALL SELECT 'cancelled', e_day FROM b WHERE status = 'canceled'
  UNION ALL SELECT 'incomplete', e_day FROM b WHERE status = 'incomplete_expired'
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, kind, CAST(count(*) AS BIGINT) AS count
FROM k WHERE day >= DATE '2025-01-01' GROUP BY 1, 2
