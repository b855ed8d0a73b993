-- Failed amount per month for the five reasons with most failed money overall, the rest as Others, with monthly share.
WITH top AS (
  SELECT reason, CAST(row_number() OVER (ORDER BY total DESC, reason) AS INTEGER) AS rank FROM (
    SELECT initial_payment_decline_reason AS reason, sum(CAST(initial_failed_amount AS DECIMAL(18,2))) AS total
    FROM failed_payments WHERE initial_payment_decline_reason IS NOT NULL GROUP BY 1
  ) ORDER BY total DESC, reason LIMIT 5
), rows AS (
  SELECT CAST(date_trunc('month', CAST(try_strptime(substr(f.initial_payment_failed_at, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month,
         coalesce(t.reason, 'Others') AS label, coalesce(t.rank, 6) AS rank, CAST(f.initial_failed_amount AS DECIMAL(18,2)) AS amt
  FROM failed_payments f LEFT JOIN top t ON f.initial_payment_decline_reason = t.reason
  WHERE try_strptime(substr(f.initial_payment_failed_at, 1, 10), '%Y-%m-%d') IS NOT NULL
), per AS (SELECT month, label, rank, CAST(sum(amt) AS DECIMAL(18,2)) AS failed_amount FROM rows GROUP BY 1, 2, 3)
SELECT month, label, CAST(rank AS INTEGER) AS rank, failed_amount,
       CAST(failed_amount AS DOUBLE) * 100 / CAST(sum(failed_amount) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM per
