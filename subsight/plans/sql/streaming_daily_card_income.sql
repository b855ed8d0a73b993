-- Succeeded card payments and amounts per day and upper-cased currency.
SELECT CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) AS day, upper(currency) AS currency,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM card_payments WHERE status = 'succeeded' AND try_strptime(substr(created, 1, 10), '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2
