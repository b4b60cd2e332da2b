-- Distinct interactions and cases per representative and UTC day.
SELECT representative, CAST(int_date AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(DISTINCT interaction_id) AS BIGINT) AS interactions,
       CAST(count(DISTINCT case_id) AS BIGINT) AS cases
FROM interactions WHERE representative IS NOT NULL AND int_date IS NOT NULL
GROUP BY 1, 2
