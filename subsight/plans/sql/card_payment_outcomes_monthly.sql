-- Card charges per month of their day by outcome, with the failure rate among settled charges.
WITH c AS (
  SELECT CAST(date_trunc('month', CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month, status
  FROM card_payments
), m AS (
  SELECT month, count(*) AS payments, count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
         count(*) FILTER (WHERE status = 'failed') AS failed
  FROM c WHERE month IS NOT NULL GROUP BY 1
)
SELECT month, CAST(payments AS BIGINT) AS payments, CAST(succeeded AS BIGINT) AS succeeded, CAST(failed AS BIGINT) AS failed,
       CAST(payments - succeeded - failed AS BIGINT) AS other,
       CASE WHEN succeeded + failed > 0 THEN failed / (succeeded + failed) END AS failure_rate
FROM m
