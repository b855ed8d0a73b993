-- Summary cards for as_of 2025-07-15, the total at 1250 in local currency for a dollar.
SELECT a.consumer_active, a.business_active, a.wallet_authorized, a.total AS total_active, i.wallet_income, i.card_income,
       CAST(1250 AS DECIMAL(18,8)) AS dollar_value,
       CAST(round_even(CAST(i.wallet_income AS DECIMAL(38,18)) / 1250 + i.card_income, 2) AS DECIMAL(18,2)) AS total_usd
FROM {{query:active_subscription_summary}} a, {{query:last_month_income_summary}} i
