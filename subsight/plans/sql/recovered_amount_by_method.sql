-- Recovered money per month of recovery and method.
WITH fp AS (
  SELECT *, CASE WHEN NOT coalesce(retries_exhausted, false) THEN 'In recovery'
                 WHEN recovered_amount IS NULL OR recovered_amount = 0 THEN 'Not recovered' ELSE 'Recovered' END AS recovery_status
  FROM failed_payments
), ram AS (
  SELECT CAST(date_trunc('month', CAST(try_strptime(substr(recovered_at, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month,
         recovery_method, CAST(sum(CAST(recovered_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS recovered_amount,
         CAST(count(*) AS BIGINT) AS payments
  FROM fp WHERE recovery_status = 'Recovered' AND recovery_method IS NOT NULL
    AND try_strptime(substr(recovered_at, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2
)
SELECT * FROM ram
