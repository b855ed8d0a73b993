-- Linear-trend forecast of monthly cancellations, fitted on each series' last twelve months, for the next three.
WITH h AS (
  SELECT 'consumer' AS series, CAST(date_trunc('month', CAST(try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month
  FROM subscription_events WHERE description = 'subscription_cancelled'
  UNION ALL
  SELECT 'business', CAST(date_trunc('month', CAST(try_strptime(substr(ended_at, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE)
  FROM business_subscriptions WHERE status = 'canceled'
), c AS (SELECT series, month, count(*) AS n FROM h WHERE month IS NOT NULL GROUP BY 1, 2),
ends AS (SELECT series, max(month) AS last FROM c GROUP BY 1),
grid AS (
  SELECT series, last, k, CAST(last - to_months(11 - k) AS DATE) AS month
  FROM ends, (SELECT CAST(unnest(range(0, 12)) AS INTEGER) AS k)
), dense AS (
  SELECT g.series, g.last, CAST(coalesce(c.n, 0) AS DOUBLE) AS y, CAST(g.k AS DOUBLE) AS x
  FROM grid g LEFT JOIN c ON c.series = g.series AND c.month = g.month
), fit AS (
  SELECT series, last, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS fitted_months FROM dense GROUP BY 1, 2
)
SELECT series, CAST(last + to_months(h) AS DATE) AS month,
       greatest(coalesce(intercept, 0) + coalesce(slope, 0) * (11 + h), 0.0) AS forecast_cancellations,
       slope, CAST(fitted_months AS BIGINT) AS fitted_months
FROM fit, (SELECT CAST(unnest(range(1, 4)) AS INTEGER) AS h)
