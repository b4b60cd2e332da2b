-- Samples received more than ten minutes late, per instance and UTC day.
SELECT namespace, instance_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS BIGINT) AS late_samples,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM metric_samples GROUP BY 1, 2, 3
