-- Six funnel stages with zeros kept.
SELECT * FROM (
  SELECT 1 AS position, 'Entered Recovery' AS stage, CAST(count(*) AS BIGINT) AS count FROM recovery_subscriptions
  UNION ALL SELECT 2, 'Unpaid', CAST(count(*) FILTER (WHERE subscription_status = 'unpaid') AS BIGINT) FROM recovery_subscriptions
  UNION ALL SELECT 3, 'Past Due', CAST(count(*) FILTER (WHERE subscription_status = 'past_due') AS BIGINT) FROM recovery_subscriptions
  UNION ALL SELECT 4, 'Active', CAST(count(*) FILTER (WHERE subscription_status = 'active') AS BIGINT) FROM recovery_subscriptions
  UNION ALL SELECT 5, 'Canceled', CAST(count(*) FILTER (WHERE subscription_status = 'canceled') AS BIGINT) FROM recovery_subscriptions
  UNION ALL SELECT 6, 'Incomplete', CAST(count(*) FILTER (WHERE subscription_status = 'incomplete') AS BIGINT) FROM recovery_subscriptions
)
