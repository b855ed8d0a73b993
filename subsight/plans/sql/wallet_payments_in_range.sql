-- Wallet payments created in 2025, compared as text.
SELECT date_created, date_approved, description, operation_type, status, CAST(transaction_amount AS DECIMAL(18,2)) AS transaction_amount
FROM wallet_payments WHERE date_created >= '2025-01-01' AND date_created <= '2025-12-31'
