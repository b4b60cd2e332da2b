-- One summary row per case seen in interactions.
WITH i AS (
    SELECT case_id, CAST(count(DISTINCT interaction_id) AS BIGINT) AS interactions,
           min(int_date) AS first_date, max(int_date) AS last_date,
           CAST(count(DISTINCT CASE WHEN interaction_type = 'rep_derivation' THEN interaction_id END) AS BIGINT) AS derivations,
           CAST(count(DISTINCT representative) AS BIGINT) AS representatives
    FROM interactions WHERE case_id IS NOT NULL GROUP BY case_id
), s AS (
    SELECT case_id, CAST(count(*) AS BIGINT) AS surveys,
           avg(CASE WHEN nps_score BETWEEN 0 AND 10 THEN nps_score END) AS avg_valid_score
    FROM (SELECT DISTINCT survey_id, case_id, nps_score FROM surveys WHERE case_id IS NOT NULL) GROUP BY case_id
)
SELECT i.case_id, i.interactions, i.first_date, i.last_date, i.derivations, i.representatives,
       coalesce(s.surveys, 0) AS surveys, s.avg_valid_score
FROM i LEFT JOIN s ON i.case_id = s.case_id
