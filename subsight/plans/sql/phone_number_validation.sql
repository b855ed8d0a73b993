-- Distinct subscriber and web-checkout numbers with country, calling code, national length and validity.
WITH nums AS (
  SELECT DISTINCT 'subscriber' AS source, user_id AS written, '+' || user_id AS number FROM subscriptions WHERE user_id IS NOT NULL
  UNION
  SELECT DISTINCT 'checkout', fields.client_reference_id, '+' || substr(fields.client_reference_id, 2)
  FROM expired_checkouts WHERE substr(fields.client_reference_id, 1, 1) = 'w'
), codes AS (SELECT * FROM {{calling_codes}}),
top_codes AS (
  SELECT c.prefix FROM codes c
  WHERE NOT EXISTS (SELECT 1 FROM codes d WHERE d.prefix <> c.prefix AND starts_with(c.prefix, d.prefix))
), d AS (
  SELECT source, written, number, CASE WHEN regexp_matches(number, '^\+[0-9]+$') THEN substr(number, 2) END AS digits FROM nums
), m AS (
  SELECT d.source, d.written, d.number, d.digits,
         (SELECT arg_max(c.country, length(c.prefix)) FROM codes c WHERE d.digits IS NOT NULL AND starts_with(d.digits, c.prefix)) AS country,
         (SELECT min(t.prefix) FROM top_codes t WHERE d.digits IS NOT NULL AND starts_with(d.digits, t.prefix)) AS calling_code
  FROM d
), v AS (
  SELECT m.*, CASE WHEN m.calling_code IS NOT NULL THEN CAST(length(m.digits) - length(m.calling_code) AS INTEGER) END AS national_length,
         coalesce(length(m.digits) <= 15
           AND length(m.digits) - length(m.calling_code) BETWEEN coalesce(national_lengths.shortest, 4) AND coalesce(national_lengths.longest, 15), false) AS valid
  FROM m LEFT JOIN {{national_lengths}} ON national_lengths.code = m.calling_code
)
SELECT source, written, number, CASE WHEN valid THEN country ELSE 'Invalid_number' END AS country, calling_code, national_length, valid
FROM v
