-- Consumer net change per month; null when a kind has no events that month.
WITH e AS (
  SELECT CAST(try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS DATE) AS day,
         CASE WHEN description IN ('new_subscription', 'subscription_already_created') THEN 'created'
              WHEN description = 'subscription_cancelled' THEN 'cancelled'
              WHEN description = 'subscription_incomplete_expired' THEN 'incomplete' END AS kind
  FROM subscription_events
), m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month,
         CAST(NULLIF(count(*) FILTER (WHERE kind = 'created'), 0) AS BIGINT) AS created,
         CAST(NULLIF(count(*) FILTER (WHERE kind = 'cancelled'), 0) AS BIGINT) AS cancelled,
         CAST(NULLIF(count(*) FILTER (WHERE kind = 'incomplete'), 0) AS BIGINT) AS incomplete
  FROM e WHERE kind IS NOT NULL AND day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1
)
SELECT month, created, cancelled, incomplete, created - cancelled - incomplete AS net FROM m
