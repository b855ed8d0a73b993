-- Sessions per day of the session date text and country.
WITH raw AS (
  SELECT id AS session_id, fields.client_reference_id AS client_reference_id, fields."customer email" AS customer_email,
         fields."customer ID" AS customer_id, fields.created AS created, fields."Created (date)" AS created_date,
         substr(fields.client_reference_id, 1, 1) AS first, substr(fields.client_reference_id, 2) AS rest
  FROM expired_checkouts
), pc AS (
  SELECT r.rest, coalesce(arg_max(calling_codes.country, length(calling_codes.prefix)), 'Invalid_number') AS phone_country
  FROM (SELECT DISTINCT rest FROM raw WHERE first = 'w') r
  LEFT JOIN {{calling_codes}} ON regexp_matches(coalesce(r.rest, ''), '^[0-9]+$') AND starts_with(r.rest, calling_codes.prefix)
  GROUP BY 1
), sessions AS (
  SELECT raw.session_id, raw.client_reference_id, raw.customer_email, raw.customer_id, raw.created, raw.created_date,
         CASE raw.first WHEN 'u' THEN 'Business' WHEN 't' THEN 'Telegram' WHEN 'w' THEN coalesce(pc.phone_country, 'Invalid_number') END AS country
  FROM raw LEFT JOIN pc ON raw.first = 'w' AND raw.rest IS NOT DISTINCT FROM pc.rest
)
SELECT CAST(try_strptime(substr(created_date, 1, 10), '%Y-%m-%d') AS DATE) AS day, country, CAST(count(*) AS BIGINT) AS count
FROM sessions WHERE country IS NOT NULL AND try_strptime(substr(created_date, 1, 10), '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2
