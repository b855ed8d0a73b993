-- Active subscriptions at the end of each day, looked up in the status history.
WITH days AS (SELECT CAST(unnest(range(DATE '2024-12-31', DATE '2026-01-01', INTERVAL 1 DAY)) AS DATE) AS day),
h AS (SELECT * FROM {{query:subscription_status_history}}),
at_end AS (
  SELECT day, subscription_id, arg_max(state, period) = 'created' AS active FROM days JOIN h ON valid_from < day + INTERVAL 1 DAY GROUP BY 1, 2
)
SELECT d.day, count(*) FILTER (WHERE n.active) AS active, count(*) FILTER (WHERE n.active AND NOT coalesce(p.active, false)) AS started,
       count(*) FILTER (WHERE p.active AND NOT n.active) AS ended
FROM days d LEFT JOIN at_end n ON n.day = d.day LEFT JOIN at_end p ON p.day = d.day - INTERVAL 1 DAY AND p.subscription_id = n.subscription_id
WHERE d.day >= DATE '2025-01-01' GROUP BY 1
