-- Created, cancelled and incomplete events of June 2025.
SELECT * FROM {{query:consumer_monthly_lifecycle}} WHERE month = DATE '2025-06-01'
