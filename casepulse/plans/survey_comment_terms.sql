-- Comment term frequencies per score class (terms: runs of Unicode letters after lower-casing).
WITH s AS (
    SELECT DISTINCT ON (survey_id) survey_id, nps_score, comment FROM surveys
    WHERE comment IS NOT NULL AND nps_score BETWEEN 0 AND 10
), t AS (
    SELECT survey_id,
           CASE WHEN nps_score >= 9 THEN 'promoter' WHEN nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS class,
           unnest(regexp_extract_all(lower(comment), '\p{L}+')) AS term
    FROM s
)
SELECT class, term, CAST(count(DISTINCT survey_id) AS BIGINT) AS surveys, CAST(count(*) AS BIGINT) AS occurrences
FROM t GROUP BY 1, 2
