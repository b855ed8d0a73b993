-- Top-up income per month in dollars, converted per month and currency at the 2025-07-15 rate.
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
SELECT month, income FROM topup
