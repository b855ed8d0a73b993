-- Recurring wallet payments per creation month, 2025 by text.
SELECT CAST(date_trunc('month', CAST(try_strptime(substr(date_created, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS count
FROM wallet_payments
WHERE date_created >= '2025-01-01' AND date_created <= '2025-12-31' AND operation_type = 'recurring_payment'
  AND try_strptime(substr(date_created, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY 1
