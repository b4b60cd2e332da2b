-- Interaction representative codes unknown to the dimension.
SELECT i.representative, CAST(count(*) AS BIGINT) AS rows,
       bool_or(EXISTS (SELECT 1 FROM representatives r
                       WHERE lower(trim(r.representative, E' \t\n\r')) = lower(trim(i.representative, E' \t\n\r')))) AS matches_after_normalizing
FROM interactions i
WHERE i.representative IS NOT NULL
  AND i.representative NOT IN (SELECT representative FROM representatives WHERE representative IS NOT NULL)
GROUP BY 1
