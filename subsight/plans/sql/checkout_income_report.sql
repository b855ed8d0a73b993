-- Card payments credited to the customer's latest expired session of the 30 days before.
WITH s AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(created / 86400) AS INTEGER) AS day FROM {{query:checkout_records_ingest}} WHERE created IS NOT NULL
), p AS (
  SELECT row_number() OVER () AS n, customer_id, day, amount_usd FROM {{query:income_ledger}} WHERE source = 'card'
), credited AS (
  SELECT n, any_value(amount_usd) AS usd, arg_max(session_id, (created, session_id)) AS session_id
  FROM p JOIN s ON s.customer_id = p.customer_id AND s.day BETWEEN p.day - 30 AND p.day GROUP BY n
), by_session AS (
  SELECT session_id, count(*) AS payments, sum(usd) AS usd FROM credited GROUP BY 1
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, country, count(*) AS sessions, count(payments) AS paying_sessions,
       CAST(coalesce(sum(payments), 0) AS BIGINT) AS payments, CAST(coalesce(sum(usd), 0) AS DECIMAL(18,2)) AS income_usd
FROM s LEFT JOIN by_session USING (session_id) GROUP BY 1, 2
