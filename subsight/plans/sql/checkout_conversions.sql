-- Emailed sessions followed by a strictly later active subscription of the same customer (the newest one reported).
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
), emailed AS (
  SELECT session_id, customer_id, created, country FROM sessions
  WHERE customer_email IS NOT NULL AND country IS DISTINCT FROM 'Business'
), conv AS (
  SELECT e.session_id, e.customer_id, e.country, e.created,
         arg_max(s.id, (s.created, s.id)) AS sub_id, max(s.created) AS sub_created
  FROM emailed e JOIN card_subscriptions s ON s.customer = e.customer_id AND s.status = 'active' AND s.created > e.created
  GROUP BY 1, 2, 3, 4
)
SELECT * FROM conv
