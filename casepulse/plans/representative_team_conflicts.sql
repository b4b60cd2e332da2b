-- Representatives listed under two or more distinct teams (NULL counts as a team).
WITH t AS (SELECT DISTINCT representative, team FROM representatives),
     n AS (SELECT representative, count(*) AS rows FROM representatives GROUP BY 1)
SELECT t.representative, list_sort(list(t.team), 'ASC', 'NULLS FIRST') AS teams, CAST(any_value(n.rows) AS BIGINT) AS rows
FROM t JOIN n ON t.representative = n.representative
GROUP BY t.representative HAVING count(*) >= 2
