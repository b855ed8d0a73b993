-- Creations and cancellations per kind, month label, subscriber country and provider.
WITH uc AS (
  SELECT u.user_id, coalesce(arg_max(calling_codes.country, length(calling_codes.prefix)), 'Invalid_number') AS phone_country
  FROM (SELECT DISTINCT user_id FROM subscription_events) u
  LEFT JOIN {{calling_codes}} ON regexp_matches(coalesce(u.user_id, ''), '^[0-9]+$') AND starts_with(u.user_id, calling_codes.prefix)
  GROUP BY 1
), ev AS (
  SELECT e.kind, e.day, CASE WHEN e.source = 't' THEN 'Telegram' ELSE coalesce(uc.phone_country, 'Invalid_number') END AS country
  FROM (SELECT user_id, source, CAST(try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS DATE) AS day,
               CASE WHEN description IN ('new_subscription', 'subscription_already_created') THEN 'created'
                    WHEN description = 'subscription_cancelled' THEN 'cancelled' END AS kind
        FROM subscription_events) e
  LEFT JOIN uc ON e.user_id IS NOT DISTINCT FROM uc.user_id
  WHERE e.kind IS NOT NULL AND e.day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT kind, strftime(day, '%Y-%m') AS month, country, 'stripe' AS provider, CAST(count(*) AS BIGINT) AS count FROM ev GROUP BY 1, 2, 3
