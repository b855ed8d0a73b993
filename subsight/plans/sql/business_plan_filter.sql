-- Business subscriptions on the plus-month plan, nickname lifted.
SELECT id, status, created, ended_at, plan.nickname AS nickname FROM business_subscriptions WHERE plan.nickname = 'plus-month'
