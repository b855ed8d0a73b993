-- Subscribers with more than one distinct row across exports.
WITH d AS (SELECT *, count(*) AS copies FROM wallet_subscribers GROUP BY ALL)
SELECT CAST(id AS VARCHAR) AS id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(copies) AS BIGINT) AS copies,
       list_sort(list_distinct(list(status))) AS statuses
FROM d GROUP BY id HAVING count(*) > 1
