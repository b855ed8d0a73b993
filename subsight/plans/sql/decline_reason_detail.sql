-- Failed amount and percentage of every non-null decline reason, all time.
WITH r AS (
  SELECT initial_payment_decline_reason AS reason, CAST(sum(CAST(initial_failed_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS failed_amount
  FROM failed_payments WHERE initial_payment_decline_reason IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY failed_amount DESC, reason) AS INTEGER) AS position, reason, failed_amount,
       CAST(round_even(CAST(failed_amount AS DECIMAL(38,10)) * 100 / sum(failed_amount) OVER (), 2) AS DECIMAL(7,2)) AS percentage
FROM r
