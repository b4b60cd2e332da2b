-- Daily arrival lag of interaction events.
SELECT CAST(int_date AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(int_date) > 86400000000) AS BIGINT) AS late_events,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(int_date)) / 1000000) AS BIGINT) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(int_date) > 86400000000) AS DOUBLE) / count(*) AS late_share
FROM interactions WHERE int_date IS NOT NULL GROUP BY 1
