-- What new, returning, growing, shrinking and lost customers changed in recurring card revenue, month by month.
WITH paid AS (
  SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, amount_usd,
         CASE WHEN contains(product, 'yearly') OR contains(product, 'Anual') THEN 12 ELSE 1 END AS n
  FROM {{query:income_ledger}} WHERE source = 'card' AND customer_id IS NOT NULL AND product <> 'Recarga'
), spread AS (
  -- A part in whole cents, half to even: up if over half is left, or half of it after an odd number.
  SELECT customer_id, CAST(month + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
         CAST(cents // n + CASE WHEN 2 * (cents % n) > n OR (2 * (cents % n) = n AND (cents // n) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(18,2)) / 100 AS part
  FROM (SELECT *, CAST(amount_usd * 100 AS BIGINT) AS cents, unnest(range(n)) AS k FROM paid)
), rev AS (SELECT customer_id, month, CAST(sum(part) AS DECIMAL(18,2)) AS usd FROM spread GROUP BY ALL HAVING CAST(sum(part) AS DECIMAL(18,2)) <> 0),
months AS (SELECT CAST(unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS month),
first AS (SELECT customer_id, min(month) AS first_month FROM rev GROUP BY 1),
both_months AS (
  SELECT m.month, f.first_month, coalesce(a.usd, 0) AS before, coalesce(b.usd, 0) AS now
  FROM months m CROSS JOIN first f
  LEFT JOIN rev a ON a.customer_id = f.customer_id AND a.month = m.month - INTERVAL 1 MONTH
  LEFT JOIN rev b ON b.customer_id = f.customer_id AND b.month = m.month
)
SELECT month, CAST(sum(before) AS DECIMAL(18,2)) AS opening,
       CAST(coalesce(sum(now) FILTER (WHERE now <> 0 AND first_month = month), 0) AS DECIMAL(18,2)) AS new_revenue,
       CAST(coalesce(sum(now) FILTER (WHERE now <> 0 AND before = 0 AND first_month < month), 0) AS DECIMAL(18,2)) AS returning_revenue,
       CAST(coalesce(sum(now - before) FILTER (WHERE before <> 0 AND now > before), 0) AS DECIMAL(18,2)) AS expansion,
       CAST(coalesce(sum(before - now) FILTER (WHERE before <> 0 AND now <> 0 AND now < before), 0) AS DECIMAL(18,2)) AS contraction,
       CAST(coalesce(sum(before) FILTER (WHERE now = 0), 0) AS DECIMAL(18,2)) AS lost, CAST(sum(now) AS DECIMAL(18,2)) AS closing
FROM both_months GROUP BY 1
