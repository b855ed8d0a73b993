-- Failed amount and payments per month of failure and recovery outcome.
WITH fp AS (
  SELECT *, CASE WHEN NOT coalesce(retries_exhausted, false) THEN 'In recovery'
                 WHEN recovered_amount IS NULL OR recovered_amount = 0 THEN 'Not recovered' ELSE 'Recovered' END AS recovery_status
  FROM failed_payments
)
SELECT CAST(date_trunc('month', CAST(try_strptime(substr(initial_payment_failed_at, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month,
       recovery_status, CAST(sum(CAST(initial_failed_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS failed_amount,
       CAST(count(*) AS BIGINT) AS payments
FROM fp WHERE try_strptime(substr(initial_payment_failed_at, 1, 10), '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2
