-- Cases with two or more survey rows.
SELECT case_id, CAST(count(*) AS BIGINT) AS survey_rows, CAST(count(DISTINCT survey_id) AS BIGINT) AS distinct_surveys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM surveys d WHERE d.case_id = s.case_id)) AS BIGINT) AS exact_repeats
FROM surveys s WHERE case_id IS NOT NULL GROUP BY case_id HAVING count(*) >= 2
