-- Per month: surveys of handed-over cases and those derived only by a later hand-over.
WITH first_derivation AS (
    SELECT case_id, min(int_date) AS first_derivation FROM interactions
    WHERE case_id IS NOT NULL AND interaction_type = 'rep_derivation' GROUP BY case_id
)
SELECT CAST(date_trunc('month', s.int_date AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS derived_surveys,
       CAST(count(*) FILTER (WHERE f.first_derivation IS NULL OR f.first_derivation > s.int_date) AS BIGINT) AS late_derived,
       CAST(count(*) FILTER (WHERE f.first_derivation IS NULL OR f.first_derivation > s.int_date) AS DOUBLE) / count(*) AS late_share
FROM surveys s JOIN first_derivation f ON s.case_id = f.case_id
WHERE s.int_date IS NOT NULL GROUP BY 1
