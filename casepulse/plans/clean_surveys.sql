-- Surveys with text trimmed (blank to NULL), a score validity flag and a reason for missing fields.
SELECT survey_id, case_id, int_date, nps_score,
       nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '') AS channel,
       nullif(regexp_replace(comment, '^\s+|\s+$', '', 'g'), '') AS comment,
       coalesce(nps_score BETWEEN 0 AND 10, false) AS score_valid,
       CASE WHEN case_id IS NULL THEN 'missing_case_id' WHEN int_date IS NULL THEN 'missing_int_date' END AS reject_reason
FROM surveys
