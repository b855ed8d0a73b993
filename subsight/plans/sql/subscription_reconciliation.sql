-- Customers whose active subscriptions differ between the event log and the processor's list.
WITH l AS (SELECT customer_id, count(*) AS n FROM {{query:subscription_current_state}} WHERE state = 'created' AND customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT customer AS customer_id, count(*) AS n FROM card_subscriptions WHERE status = 'active' AND customer IS NOT NULL GROUP BY 1)
SELECT customer_id, coalesce(l.n, 0) AS log_active, coalesce(c.n, 0) AS listed_active,
       CASE WHEN c.n IS NULL THEN 'log only' WHEN l.n IS NULL THEN 'list only' ELSE 'counts differ' END AS finding
FROM l FULL JOIN c USING (customer_id) WHERE l.n IS DISTINCT FROM c.n
