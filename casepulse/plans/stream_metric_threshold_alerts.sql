-- Final CPU alerts: closed windows whose counted non-NULL values average above 70.
WITH counted AS (
    SELECT * FROM metric_samples
    WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000 AND metric = 'cpu_usage' AND value IS NOT NULL
), w AS (
    SELECT namespace, instance_id, floor(epoch_us(ts) / 300000000) AS b,
           CAST(sum(value) AS DOUBLE) / CAST(count(value) AS DOUBLE) AS average
    FROM counted GROUP BY 1, 2, 3
)
SELECT namespace, instance_id, to_timestamp(b * 300) AS window_start, average
FROM w
WHERE average > 70 AND (b + 1) * 300000000 <= (SELECT max(epoch_us(ts)) FROM metric_samples) - 600000000
