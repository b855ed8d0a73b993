-- Email addresses of expired checkouts that have no active card subscription.
WITH s AS (
  SELECT *, lower(trim(customer_email)) AS email FROM {{query:checkout_records_ingest}}
  WHERE customer_email IS NOT NULL AND country IS DISTINCT FROM 'Business' AND trim(customer_email) <> ''
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY email) AS sessions,
         row_number() OVER (PARTITION BY email ORDER BY created DESC NULLS LAST, session_id DESC) AS nth FROM s
)
SELECT email, sessions, session_id AS last_session_id, created AS last_created, country FROM ranked
WHERE nth = 1 AND email NOT IN (
  SELECT email FROM s JOIN card_subscriptions c ON c.customer = s.customer_id AND c.status = 'active')
