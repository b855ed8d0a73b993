-- Typed subscription documents with their start day.
SELECT *, CAST(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d') AS DATE) AS start_day FROM subscriptions
