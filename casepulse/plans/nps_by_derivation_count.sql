-- NPS by number of distinct hand-overs of the case.
WITH h AS (
    SELECT case_id, count(DISTINCT CASE WHEN interaction_type = 'rep_derivation' THEN interaction_id END) AS n
    FROM interactions WHERE case_id IS NOT NULL GROUP BY case_id
), c AS (
    SELECT CASE WHEN h.n >= 3 THEN '3+' ELSE CAST(h.n AS VARCHAR) END AS bucket,
           CAST(count(*) AS BIGINT) AS surveys,
           CAST(sum(CASE WHEN nps_score BETWEEN 9 AND 10 THEN 1 ELSE 0 END) AS BIGINT) AS promoters,
           CAST(sum(CASE WHEN nps_score BETWEEN 0 AND 6 THEN 1 ELSE 0 END) AS BIGINT) AS detractors
    FROM surveys s JOIN h ON s.case_id = h.case_id GROUP BY 1
)
SELECT *, CAST((promoters - detractors) * 100 AS DOUBLE) / CAST(surveys AS DOUBLE) AS nps FROM c
