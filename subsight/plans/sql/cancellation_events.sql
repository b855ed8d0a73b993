-- Events of one lifecycle kind whose text-prefix day lies in 2025.
SELECT user_id, source, day FROM (
  SELECT user_id, source, description,
         CAST(try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS DATE) AS day
  FROM subscription_events
) WHERE description IN ('subscription_cancelled') AND day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
