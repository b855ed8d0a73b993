-- Per customer: card payments by outcome and recovery cases.
WITH fp AS (
  SELECT *, CASE WHEN NOT coalesce(retries_exhausted, false) THEN 'In recovery'
                 WHEN recovered_amount IS NULL OR recovered_amount = 0 THEN 'Not recovered' ELSE 'Recovered' END AS recovery_status
  FROM failed_payments
),
c AS (SELECT customer, count(*) AS payments, count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
             count(*) FILTER (WHERE status = 'failed') AS failed FROM card_payments WHERE customer IS NOT NULL GROUP BY 1),
r AS (SELECT customer, count(*) AS recovery_cases, count(*) FILTER (WHERE recovery_status = 'Recovered') AS recovered_cases
      FROM fp WHERE customer IS NOT NULL GROUP BY 1)
SELECT coalesce(c.customer, r.customer) AS customer, CAST(coalesce(payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(succeeded, 0) AS BIGINT) AS succeeded, CAST(coalesce(failed, 0) AS BIGINT) AS failed,
       CAST(coalesce(recovery_cases, 0) AS BIGINT) AS recovery_cases, CAST(coalesce(recovered_cases, 0) AS BIGINT) AS recovered_cases
FROM c FULL OUTER JOIN r ON c.customer = r.customer
