-- Share of each creation-month cohort not cancelled by the end of each later month up to 2025-12.
WITH pe AS (
  SELECT *, regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 1) AS d_, regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 2) AS t_,
         regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 3) AS f_, regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 4) AS z_
  FROM subscription_events
), pt AS (
  SELECT *, CASE WHEN regexp_matches(coalesce("timestamp", ''), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$')
                 THEN TRY_CAST(d_ || ' ' || coalesce(nullif(t_, ''), '00:00:00') || substr(f_, 1, 7) AS TIMESTAMP) END AS event_time,
         CASE WHEN length(z_) = 6 THEN (CASE WHEN substr(z_, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(z_, 2, 2) AS INTEGER) * 3600 + CAST(substr(z_, 5, 2) AS INTEGER) * 60) ELSE 0 END AS off
  FROM pe
), clean AS (
  SELECT event_id, event_time, CAST(event_time AS DATE) AS event_day, description, user_id, source, subscription_id, plan_id,
         customerId AS customer_id, received_at, off,
         (epoch_us(received_at) - epoch_us(event_time - to_seconds(off))) / 1000000.0 AS delay
  FROM pt WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), lc AS (
  SELECT *, CASE WHEN description IN ('new_subscription', 'subscription_already_created') THEN 'created'
                 WHEN description = 'subscription_cancelled' THEN 'cancelled'
                 WHEN description = 'subscription_incomplete_expired' THEN 'incomplete' END AS kind
  FROM clean WHERE subscription_id IS NOT NULL
), ls AS (
  SELECT c.subscription_id, c.created_time,
         (SELECT min(x.event_time) FROM lc x WHERE x.subscription_id = c.subscription_id AND x.kind = 'cancelled' AND x.event_time >= c.created_time) AS cancelled_time
  FROM (SELECT subscription_id, min(event_time) AS created_time FROM lc WHERE kind = 'created' GROUP BY 1) c
),
c AS (SELECT CAST(date_trunc('month', created_time) AS DATE) AS cm, cancelled_time FROM ls
      WHERE date_trunc('month', created_time) <= DATE '2025-12-01'),
k AS (SELECT cm, unnest(range(0, CAST(date_diff('month', cm, DATE '2025-12-01') AS BIGINT) + 1)) AS k FROM (SELECT DISTINCT cm FROM c))
SELECT k.cm AS cohort_month, CAST(k.k AS INTEGER) AS months_since, CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(*) FILTER (WHERE c.cancelled_time IS NULL OR c.cancelled_time >= k.cm + to_months(CAST(k.k AS INTEGER) + 1)) AS BIGINT) AS retained,
       count(*) FILTER (WHERE c.cancelled_time IS NULL OR c.cancelled_time >= k.cm + to_months(CAST(k.k AS INTEGER) + 1)) / count(*) AS retention
FROM k JOIN c ON c.cm = k.cm GROUP BY 1, 2
