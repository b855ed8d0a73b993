-- Seven most frequent role answers plus an Otros remainder, numbered as the survey chart shows.
WITH a AS (SELECT role AS answer, count(*) AS count FROM onboardings WHERE role IS NOT NULL GROUP BY 1),
d AS (
  SELECT row_number() OVER (ORDER BY count DESC, answer) AS pos, answer, count,
         CAST(round_even(CAST(count AS DECIMAL(38,10)) * 100 / sum(count) OVER (), 2) AS DECIMAL(7,2)) AS percentage
  FROM a
), top AS (
  SELECT answer, count, percentage, false AS is_remainder, CASE WHEN answer = 'Otros' THEN 1 ELSE 0 END AS grp FROM d WHERE pos <= 7
), rest AS (
  SELECT 'Otros' AS answer, sum(count) AS count, CAST(sum(percentage) AS DECIMAL(7,2)) AS percentage, true AS is_remainder, 2 AS grp
  FROM d WHERE pos > 7 HAVING count(*) > 0
), u AS (SELECT * FROM top UNION ALL SELECT * FROM rest)
SELECT CAST(row_number() OVER (ORDER BY grp, count, answer DESC) AS INTEGER) AS position, answer, CAST(count AS BIGINT) AS count,
       percentage, is_remainder
FROM u
