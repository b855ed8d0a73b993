-- Business-descriptor card income per month, unconverted.
WITH csp AS (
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
SELECT CAST(date_trunc('month', CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(18,2)) AS income
FROM csp WHERE statement_descriptor = 'BIZAPP' GROUP BY 1
