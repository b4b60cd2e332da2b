-- Hand-overs between representatives: the predecessor's representative to the deriving one.
WITH r AS (
    SELECT DISTINCT ON (interaction_id) * FROM interactions
    WHERE case_id IS NOT NULL AND int_date IS NOT NULL
), o AS (
    SELECT interaction_type, representative AS to_representative,
           lag(representative) OVER (PARTITION BY case_id ORDER BY int_date, interaction_id) AS from_representative,
           row_number() OVER (PARTITION BY case_id ORDER BY int_date, interaction_id) AS pos
    FROM r
)
SELECT from_representative, to_representative, CAST(count(*) AS BIGINT) AS handovers
FROM o WHERE interaction_type = 'rep_derivation' AND pos > 1
GROUP BY 1, 2
