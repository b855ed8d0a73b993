-- One row per event id with a usable timestamp, earliest-received copy.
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
)
SELECT event_id, event_time, event_day, description, user_id, source, subscription_id, plan_id, customer_id, received_at FROM clean
