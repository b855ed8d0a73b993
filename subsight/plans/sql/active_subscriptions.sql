-- Documents in the active status group.
SELECT doc_id, user_id, provider, status, source, reason FROM subscriptions WHERE status IN ('active', 'authorized')
