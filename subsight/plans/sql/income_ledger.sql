-- Every payment that brought money in, in dollars at the rate of its own day.
WITH fxp AS (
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
     OR (endpoint = 'official' AND venta > 0)),
prices(price, label) AS (VALUES (1.50, 'Plan Basic'), (30, 'Plan Plus'), (100, 'Plan Business'), (2.99, 'Basic-monthly'), (15, 'Plus-monthly'), (19.99, 'Unlimited-monthly'), (26.99, 'Basic-yearly'), (135, 'Plus-yearly'), (179.99, 'Unlimited-yearly'), (3.38, 'Plus RoW'), (2.42, 'Telegram'), (5.32, 'Plus US / ESP'), (27.55, 'Plus RoW Anual'), (42.56, 'Plus US / ESP Anual')),
pay AS (
  SELECT 'card' AS source, CAST(id AS VARCHAR) AS payment_id, created AS paid_at, customer AS customer_id,
         CASE WHEN statement_descriptor IS NULL THEN 'Recarga' ELSE coalesce(label, 'Recarga') END AS product,
         upper(currency) AS currency, CAST(amount AS DECIMAL(18,2)) AS amount, 'pair' AS endpoint, upper(currency) AS priced_in
  FROM card_payments LEFT JOIN prices ON CAST(amount AS DECIMAL(18,2)) = price WHERE status = 'succeeded'
  UNION ALL
  SELECT 'wallet', CAST(id AS VARCHAR), date_approved, NULL,
         CASE WHEN starts_with(description, 'Consumer ') THEN 'Suscripciones' WHEN description = 'single_payment_discount' THEN 'Plan de 3 meses'
              WHEN description = 'single_payment_C' THEN 'Recargas de tokens' WHEN description = 'single_payment_T' THEN 'Recargas de minutos'
              ELSE description END,
         upper(currency_id), CAST(transaction_amount AS DECIMAL(18,2)), 'official', 'USD/ARS'
  FROM wallet_payments WHERE status = 'approved'
), dated AS (
  SELECT *, CAST(try_strptime(substr(paid_at, 1, 10), '%Y-%m-%d') AS DATE) AS day FROM pay
), pick AS (
  SELECT k.endpoint, k.priced_in, k.day, arg_max(fx.rate, (fx.fetched_at, fx.quote_id)) AS rate
  FROM (SELECT DISTINCT endpoint, priced_in, day FROM dated WHERE day IS NOT NULL) k
  JOIN fx ON fx.endpoint = k.endpoint AND fx.currency = k.priced_in AND fx.fetched_at < k.day + INTERVAL 1 DAY
  GROUP BY ALL
)
SELECT source, payment_id, day, customer_id, product, currency, amount,
       CAST(CASE WHEN source = 'card' AND currency = 'USD' THEN amount WHEN rate IS NULL THEN amount
                 WHEN source = 'card' THEN round_even(amount * rate, 2)
                 ELSE round_even(CAST(amount AS DOUBLE) / CAST(rate AS DOUBLE), 2) END AS DECIMAL(18,2)) AS amount_usd,
       (rate IS NULL AND NOT (source = 'card' AND currency IS NOT DISTINCT FROM 'USD')) AS fx_missing
FROM dated LEFT JOIN pick USING (endpoint, priced_in, day) WHERE day IS NOT NULL
