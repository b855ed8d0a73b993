-- Approved wallet income per approval month, local currency.
SELECT CAST(date_trunc('month', CAST(try_strptime(substr(date_approved, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month,
       CAST(sum(CAST(transaction_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS income
FROM wallet_payments
WHERE date_created >= '2025-01-01' AND date_created <= '2025-12-31' AND status = 'approved'
  AND try_strptime(substr(date_approved, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY 1
