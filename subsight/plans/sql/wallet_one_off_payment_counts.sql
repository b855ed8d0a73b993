-- One-off wallet payments per creation month and product, 2025 by text.
SELECT CAST(date_trunc('month', CAST(try_strptime(substr(date_created, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month,
       CASE description WHEN 'single_payment_discount' THEN 'Plan de 3 meses' WHEN 'single_payment_C' THEN 'Recargas de tokens'
                        WHEN 'single_payment_T' THEN 'Recargas de minutos' END AS product,
       CAST(count(*) AS BIGINT) AS count
FROM wallet_payments
WHERE date_created >= '2025-01-01' AND date_created <= '2025-12-31' AND operation_type = 'regular_payment'
  AND description IN ('single_payment_discount', 'single_payment_C', 'single_payment_T')
  AND try_strptime(substr(date_created, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
