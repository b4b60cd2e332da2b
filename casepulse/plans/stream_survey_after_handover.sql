-- Surveys answered within three days after a hand-over of their case.
SELECT DISTINCT s.survey_id, i.interaction_id, s.case_id, i.representative, i.int_date AS handed_over_at,
       s.int_date AS answered_at, s.nps_score
FROM surveys s JOIN interactions i ON i.case_id = s.case_id
WHERE i.interaction_type = 'rep_derivation' AND i.ingested_at - i.int_date <= INTERVAL 24 HOURS
  AND s.int_date >= i.int_date AND s.int_date - i.int_date <= INTERVAL 72 HOURS
