-- Interactions with text trimmed (blank to NULL) and a reason for missing required fields.
SELECT interaction_id, case_id, int_date,
       nullif(regexp_replace(interaction_type, '^\s+|\s+$', '', 'g'), '') AS interaction_type,
       nullif(regexp_replace(representative, '^\s+|\s+$', '', 'g'), '') AS representative,
       nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '') AS channel,
       ingested_at,
       CASE WHEN case_id IS NULL THEN 'missing_case_id' WHEN int_date IS NULL THEN 'missing_int_date' END AS reject_reason
FROM interactions
