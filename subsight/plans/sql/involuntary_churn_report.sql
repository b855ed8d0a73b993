-- Cancellations of 2025 by month; involuntary if the last payment event before failed at most 30 days ago.
WITH cancelled AS (
  SELECT subscription_id, period, valid_from FROM {{query:subscription_status_history}}
  WHERE state = 'cancelled' AND valid_from >= TIMESTAMP '2025-01-01' AND valid_from < TIMESTAMP '2026-01-01'
), judged AS (
  SELECT c.valid_from, p.description = 'payment_failed' AND p.event_time >= c.valid_from - INTERVAL 30 DAY AS involuntary
  FROM cancelled c LEFT JOIN {{query:event_log_ingest}} p
    ON p.subscription_id = c.subscription_id AND p.description IN ('invoice_paid', 'payment_failed') AND p.event_time <= c.valid_from
  QUALIFY row_number() OVER (PARTITION BY c.subscription_id, c.period ORDER BY p.event_time DESC NULLS LAST, p.received_at DESC, p.event_id DESC) = 1
), months AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT m.month, count(valid_from) AS cancelled, count(*) FILTER (WHERE involuntary) AS involuntary,
       count(valid_from) - count(*) FILTER (WHERE involuntary) AS voluntary,
       CASE WHEN count(valid_from) > 0 THEN count(*) FILTER (WHERE involuntary) / count(valid_from) END AS involuntary_share
FROM months m LEFT JOIN judged ON date_trunc('month', valid_from) = m.month GROUP BY 1
