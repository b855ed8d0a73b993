-- Count and percentage of every non-null answer to the role question, largest first.
WITH a AS (SELECT role AS answer, count(*) AS count FROM onboardings WHERE role IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, answer) AS INTEGER) AS position, answer, CAST(count AS BIGINT) AS count,
       CAST(round_even(CAST(count AS DECIMAL(38,10)) * 100 / sum(count) OVER (), 2) AS DECIMAL(7,2)) AS percentage
FROM a
