-- Longest calling-code prefix of '+' || user_id for each distinct user id.
WITH u AS (SELECT DISTINCT user_id FROM subscriptions WHERE user_id IS NOT NULL),
m AS (
  SELECT u.user_id, arg_max(calling_codes.country, length(calling_codes.prefix)) AS country
  FROM u JOIN {{calling_codes}} ON regexp_matches(u.user_id, '^[0-9]+$') AND starts_with(u.user_id, calling_codes.prefix)
  GROUP BY 1
)
SELECT u.user_id, coalesce(m.country, 'Invalid_number') AS country FROM u LEFT JOIN m USING (user_id)
