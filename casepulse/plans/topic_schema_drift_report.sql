-- Payload fields per topic, flagging unexpected ones.
WITH objs AS (
    SELECT topic, CAST(decode(value) AS JSON) AS j FROM topic_records
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
), f AS (SELECT topic, unnest(json_keys(j)) AS field FROM objs)
SELECT topic, field, CAST(count(*) AS BIGINT) AS records,
       (topic = 'support.interactions.v1' AND field IN ('interaction_id', 'case_id', 'int_date', 'interaction_type', 'representative'))
       OR (topic = 'support.surveys.v1' AND field IN ('survey_id', 'case_id', 'int_date', 'nps_score', 'channel')) AS expected
FROM f GROUP BY 1, 2
