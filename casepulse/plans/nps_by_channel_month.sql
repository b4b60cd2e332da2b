-- Monthly NPS per survey channel.
WITH c AS (
    SELECT CAST(date_trunc('month', int_date AT TIME ZONE 'UTC') AS DATE) AS month, channel,
           CAST(sum(CASE WHEN nps_score BETWEEN 9 AND 10 THEN 1 ELSE 0 END) AS BIGINT) AS promoters,
           CAST(sum(CASE WHEN nps_score BETWEEN 0 AND 6 THEN 1 ELSE 0 END) AS BIGINT) AS detractors,
           CAST(count(*) AS BIGINT) AS surveys
    FROM surveys GROUP BY 1, 2
)
SELECT *, CAST((promoters - detractors) * 100 AS DOUBLE) / CAST(surveys AS DOUBLE) AS nps FROM c
