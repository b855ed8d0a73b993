-- Documents not exactly 'cancelled' (null kept) with both exclusion flags absent.
SELECT doc_id, user_id, provider, status, source, reason, substr(start_date, 1, 10) AS start_day
FROM subscriptions
WHERE status IS DISTINCT FROM 'cancelled' AND is_experiment_gift IS NULL AND is_free_balance_error IS NULL
