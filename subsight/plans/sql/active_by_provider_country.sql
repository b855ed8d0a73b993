-- Live active-group documents per provider (null as 'mp') and subscriber country.
WITH uc AS (
  SELECT u.user_id, coalesce(arg_max(calling_codes.country, length(calling_codes.prefix)), 'Invalid_number') AS phone_country
  FROM (SELECT DISTINCT user_id FROM subscriptions) u
  LEFT JOIN {{calling_codes}} ON regexp_matches(coalesce(u.user_id, ''), '^[0-9]+$') AND starts_with(u.user_id, calling_codes.prefix)
  GROUP BY 1
), live AS (
  SELECT l.*, coalesce(l.provider, 'mp') AS provider_d,
         CASE WHEN l.source = 't' THEN 'Telegram' ELSE coalesce(uc.phone_country, 'Invalid_number') END AS country,
         CAST(try_strptime(l.start_day, '%Y-%m-%d') AS DATE) AS start_valid
  FROM (SELECT doc_id, user_id, provider, status, source, reason, substr(start_date, 1, 10) AS start_day FROM subscriptions
        WHERE status IS DISTINCT FROM 'cancelled' AND is_experiment_gift IS NULL AND is_free_balance_error IS NULL) l
  LEFT JOIN uc ON l.user_id IS NOT DISTINCT FROM uc.user_id
)
SELECT provider_d AS provider, country, CAST(count(*) AS BIGINT) AS count FROM live
WHERE status IN ('active', 'authorized') AND start_valid IS NOT NULL AND source IS NOT NULL GROUP BY 1, 2
