-- The ten customers with most raw log rows.
WITH c AS (
  SELECT customerId, count(*) AS events, count(DISTINCT event_id) AS distinct_event_ids, count(DISTINCT subscription_id) AS subscriptions
  FROM subscription_events GROUP BY 1
), t AS (SELECT count(*) AS total FROM subscription_events)
SELECT CAST(row_number() OVER (ORDER BY events DESC, customerId ASC NULLS LAST) AS INTEGER) AS rank, customerId AS customer_id,
       CAST(events AS BIGINT) AS events, CAST(distinct_event_ids AS BIGINT) AS distinct_event_ids,
       CAST(subscriptions AS BIGINT) AS subscriptions, events / total AS share
FROM c, t ORDER BY events DESC, customerId ASC NULLS LAST LIMIT 10
