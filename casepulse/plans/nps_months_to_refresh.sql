-- Survey months touched by interactions ingested since 2025-12-01.
SELECT CAST(date_trunc('month', int_date AT TIME ZONE 'UTC') AS DATE) AS month, CAST(count(*) AS BIGINT) AS touched_surveys
FROM surveys
WHERE case_id IN (SELECT case_id FROM interactions WHERE ingested_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00')
GROUP BY 1
