-- Recovered share of settled failed payments per decline reason.
WITH fp AS (
  SELECT *, CASE WHEN NOT coalesce(retries_exhausted, false) THEN 'In recovery'
                 WHEN recovered_amount IS NULL OR recovered_amount = 0 THEN 'Not recovered' ELSE 'Recovered' END AS recovery_status
  FROM failed_payments
)
SELECT initial_payment_decline_reason AS reason, CAST(count(*) AS BIGINT) AS settled,
       CAST(count(*) FILTER (WHERE recovery_status = 'Recovered') AS BIGINT) AS recovered,
       CAST(sum(CAST(initial_failed_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS failed_amount,
       CAST(coalesce(sum(CAST(recovered_amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS recovered_amount,
       count(*) FILTER (WHERE recovery_status = 'Recovered') / count(*) AS recovery_rate
FROM fp WHERE recovery_status IN ('Recovered', 'Not recovered') GROUP BY 1
