-- Succeeded card top-ups (no descriptor) in range, end day excluded.
SELECT id, created, CAST(amount AS DECIMAL(18,2)) AS amount, currency FROM card_payments
WHERE status = 'succeeded' AND statement_descriptor IS NULL AND created >= '2025-01-01' AND created < '2025-12-31'
