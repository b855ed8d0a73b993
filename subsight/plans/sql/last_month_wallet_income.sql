-- Approved wallet income approved in June 2025.
SELECT CAST(coalesce(sum(CAST(transaction_amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS income
FROM wallet_payments
WHERE status = 'approved'
  AND CAST(try_strptime(substr(date_approved, 1, 10), '%Y-%m-%d') AS DATE) >= DATE '2025-06-01'
  AND CAST(try_strptime(substr(date_approved, 1, 10), '%Y-%m-%d') AS DATE) < DATE '2025-07-01'
