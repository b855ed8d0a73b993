-- What card customers have paid by month of first payment and months since.
WITH paid AS (
  SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, amount_usd
  FROM {{query:income_ledger}} WHERE source = 'card' AND customer_id IS NOT NULL AND day <= DATE '2025-12-31'
), cohort AS (SELECT customer_id, min(month) AS cohort_month FROM paid GROUP BY 1),
grid AS (
  SELECT cohort_month, count(*) AS customers, unnest(range(CAST(date_diff('month', cohort_month, DATE '2025-12-01') AS BIGINT) + 1)) AS k
  FROM cohort GROUP BY 1
), income AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS k, sum(amount_usd) AS usd FROM paid JOIN cohort USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, CAST(k AS INTEGER) AS months_since, customers, CAST(coalesce(usd, 0) AS DECIMAL(18,2)) AS income_usd,
       CAST(sum(coalesce(usd, 0)) OVER w AS DECIMAL(18,2)) AS cumulative_usd, CAST(sum(coalesce(usd, 0)) OVER w AS DOUBLE) / customers AS usd_per_customer
FROM grid LEFT JOIN income USING (cohort_month, k) WINDOW w AS (PARTITION BY cohort_month ORDER BY k)
