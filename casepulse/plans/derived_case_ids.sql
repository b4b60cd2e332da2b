-- Cases handed over at least once.
SELECT case_id, CAST(count(*) AS BIGINT) AS derivations,
       min(int_date) AS first_derivation, max(int_date) AS last_derivation
FROM interactions WHERE interaction_type = 'rep_derivation'
GROUP BY case_id
