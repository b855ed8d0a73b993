-- Authorized documents per listed wallet plan.
SELECT reason, CAST(count(*) AS BIGINT) AS count FROM subscriptions
WHERE status = 'authorized' AND reason IN ('Plus Mensual', 'Plus Anual', 'Basico Mensual', 'Basico Anual', 'Ilimitado Mensual', 'Ilimitado Anual')
GROUP BY 1
