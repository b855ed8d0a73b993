-- Summary card counts.
WITH c AS (
  SELECT CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS consumer_active,
         CAST(count(*) FILTER (WHERE status = 'authorized' AND reason IN ('Plus Mensual', 'Plus Anual', 'Basico Mensual', 'Basico Anual', 'Ilimitado Mensual', 'Ilimitado Anual')) AS BIGINT) AS wallet_authorized
  FROM subscriptions
), b AS (SELECT CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS business_active FROM business_subscriptions)
SELECT consumer_active, business_active, wallet_authorized, consumer_active + business_active + wallet_authorized AS total FROM c, b
