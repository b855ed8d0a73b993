-- Row counts of the twelve stored overview results.
WITH
cml AS (WITH e AS (
  SELECT CAST(try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS DATE) AS day,
         CASE WHEN description IN ('new_subscription', 'subscription_already_created') THEN 'created'
              WHEN description = 'subscription_cancelled' THEN 'cancelled'
              WHEN description = 'subscription_incomplete_expired' THEN 'incomplete' END AS kind
  FROM subscription_events
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, kind, CAST(count(*) AS BIGINT) AS count
FROM e WHERE kind IS NOT NULL AND day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2),
bml AS (WITH b AS (
  SELECT status,
         CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) AS c_day,
         CAST(try_strptime(substr(ended_at, 1, 10), '%Y-%m-%d') AS DATE) AS e_day
  FROM business_subscriptions
), k AS (
  SELECT 'created' AS kind, c_day AS day FROM b
  UNION ALL SELECT 'cancelled', e_day FROM b WHERE status = 'canceled'
  UNION ALL SELECT 'incomplete', e_day FROM b WHERE status = 'incomplete_expired'
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, kind, CAST(count(*) AS BIGINT) AS count
FROM k WHERE day >= DATE '2025-01-01' GROUP BY 1, 2),
mec AS (WITH uc AS (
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
SELECT kind, strftime(day, '%Y-%m') AS month, country, 'stripe' AS provider, CAST(count(*) AS BIGINT) AS count FROM ev GROUP BY 1, 2, 3),
csp AS (WITH csp AS (
  SELECT id, created, statement_descriptor, CAST(amount AS DECIMAL(18,2)) AS amount, currency,
    CASE CAST(amount AS DECIMAL(18,2))
      WHEN 1.50 THEN 'Plan Basic' WHEN 30 THEN 'Plan Plus' WHEN 100 THEN 'Plan Business'
      WHEN 2.99 THEN 'Basic-monthly' WHEN 15 THEN 'Plus-monthly' WHEN 19.99 THEN 'Unlimited-monthly'
      WHEN 26.99 THEN 'Basic-yearly' WHEN 135 THEN 'Plus-yearly' WHEN 179.99 THEN 'Unlimited-yearly'
      WHEN 3.38 THEN 'Plus RoW' WHEN 2.42 THEN 'Telegram' WHEN 5.32 THEN 'Plus US / ESP'
      WHEN 27.55 THEN 'Plus RoW Anual' WHEN 42.56 THEN 'Plus US / ESP Anual' ELSE 'Recarga' END AS description
  FROM card_payments
  WHERE status = 'succeeded' AND statement_descriptor IS NOT NULL AND created >= '2025-01-01' AND created < '2025-12-31'
)
SELECT * FROM csp),
top AS (WITH fxp AS (
  SELECT quote_id, fetched_at, endpoint,
         json_extract_string(js, '$.result') AS result, json_extract_string(js, '$.base_code') AS base,
         json_extract_string(js, '$.target_code') AS target,
         TRY_CAST(json_extract(js, '$.conversion_rate') AS DOUBLE) AS cr, TRY_CAST(json_extract(js, '$.venta') AS DOUBLE) AS venta
  FROM (SELECT quote_id, fetched_at, endpoint, CASE WHEN json_valid(payload) THEN payload END AS js FROM fx_quotes)
), fx AS (
  SELECT quote_id, fetched_at, endpoint,
         CASE WHEN endpoint = 'pair' THEN upper(base) ELSE 'USD/ARS' END AS currency,
         CAST(CASE WHEN endpoint = 'pair' THEN cr ELSE venta END AS DECIMAL(18,8)) AS rate
  FROM fxp
  WHERE (endpoint = 'pair' AND result = 'success' AND target = 'USD' AND cr > 0 AND base IS NOT NULL)
     OR (endpoint = 'official' AND venta > 0)
), rates_asof AS (
  SELECT currency, rate FROM (
    SELECT currency, rate, row_number() OVER (PARTITION BY currency ORDER BY fetched_at DESC, quote_id DESC) AS rn
    FROM fx WHERE fetched_at < TIMESTAMP '2025-07-16 00:00:00'
  ) WHERE rn = 1
), tp AS (
  SELECT CAST(date_trunc('month', CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month,
         upper(currency) AS currency, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
  FROM card_payments WHERE status = 'succeeded' AND statement_descriptor IS NULL AND created >= '2025-01-01' AND created < '2025-12-31'
    AND try_strptime(substr(created, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2
), topup AS (
  SELECT month, CAST(round_even(sum(CASE WHEN tp.currency = 'USD' THEN tp.amount WHEN a.rate IS NOT NULL THEN round_even(tp.amount * a.rate, 2) ELSE tp.amount END), 2) AS DECIMAL(18,2)) AS income
  FROM tp LEFT JOIN rates_asof a ON a.currency = tp.currency AND a.currency <> 'USD/ARS' GROUP BY 1
)
SELECT month, income FROM topup),
wap AS (SELECT reason, CAST(count(*) AS BIGINT) AS count FROM subscriptions
WHERE status = 'authorized' AND reason IN ('Plus Mensual', 'Plus Anual', 'Basico Mensual', 'Basico Anual', 'Ilimitado Mensual', 'Ilimitado Anual')
GROUP BY 1),
wpr AS (SELECT date_created, date_approved, description, operation_type, status, CAST(transaction_amount AS DECIMAL(18,2)) AS transaction_amount
FROM wallet_payments WHERE date_created >= '2025-01-01' AND date_created <= '2025-12-31')
SELECT 'consumer_created' AS result_name, CAST(count(*) AS BIGINT) AS row_count FROM cml WHERE kind = 'created'
UNION ALL SELECT 'consumer_cancelled', count(*) FROM cml WHERE kind = 'cancelled'
UNION ALL SELECT 'consumer_incomplete', count(*) FROM cml WHERE kind = 'incomplete'
UNION ALL SELECT 'business_created', count(*) FROM bml WHERE kind = 'created'
UNION ALL SELECT 'business_cancelled', count(*) FROM bml WHERE kind = 'cancelled'
UNION ALL SELECT 'business_incomplete', count(*) FROM bml WHERE kind = 'incomplete'
UNION ALL SELECT 'creations_by_country', count(*) FROM mec WHERE kind = 'created'
UNION ALL SELECT 'cancellations_by_country', count(*) FROM mec WHERE kind = 'cancelled'
UNION ALL SELECT 'card_subscription_payments', count(*) FROM csp
UNION ALL SELECT 'topup_income', count(*) FROM top
UNION ALL SELECT 'wallet_active_by_plan', count(*) FROM wap
UNION ALL SELECT 'wallet_payments', count(*) FROM wpr
