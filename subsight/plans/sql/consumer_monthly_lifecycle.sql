-- Lifecycle events per month and kind, days 2025-01-01..2025-12-31 from the text prefix.
WITH e AS (
  SELECT CAST(try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS DATE) AS day,
         CASE WHEN description IN ('new_subscription', 'subscription_already_created') THEN 'created'
              WHEN description = 'subscription_cancelled' THEN 'cancelled'
              WHEN description = 'subscription_incomplete_expired' THEN 'incomplete' END AS kind
  FROM subscription_events
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, kind, CAST(count(*) AS BIGINT) AS count
FROM e WHERE kind IS NOT NULL AND day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
