-- The decline-reason detail as exported text: whole dollars with separators and two-decimal percentages.
WITH r AS (
  SELECT initial_payment_decline_reason AS reason, CAST(sum(CAST(initial_failed_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS failed_amount
  FROM failed_payments WHERE initial_payment_decline_reason IS NOT NULL GROUP BY 1
)
SELECT reason, '$' || format('{:,}', CAST(round_even(failed_amount, 0) AS BIGINT)) AS failed_amount_label,
       CAST(CAST(round_even(CAST(failed_amount AS DECIMAL(38,10)) * 100 / sum(failed_amount) OVER (), 2) AS DECIMAL(7,2)) AS VARCHAR) AS percentage_label
FROM r
