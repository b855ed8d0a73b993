-- First page (10 rows) of failed payments by failed amount descending, ties by payment id.
WITH fp AS (
  SELECT *, CASE WHEN NOT coalesce(retries_exhausted, false) THEN 'In recovery'
                 WHEN recovered_amount IS NULL OR recovered_amount = 0 THEN 'Not recovered' ELSE 'Recovered' END AS recovery_status
  FROM failed_payments
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY initial_failed_amount DESC NULLS LAST, payment_intent) AS BIGINT) AS position,
         payment_intent, customer, currency, CAST(initial_failed_amount AS DECIMAL(18,2)) AS initial_failed_amount,
         initial_payment_decline_reason, recovery_status
  FROM fp
) WHERE position <= 10
