-- Final five-minute averages: rows received within 10 minutes, windows closed by max(ts) - 10 minutes.
WITH counted AS (
    SELECT * FROM metric_samples WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000
), w AS (
    SELECT namespace, instance_id, metric, floor(epoch_us(ts) / 300000000) AS b,
           CAST(count(value) AS BIGINT) AS samples,
           CAST(sum(value) AS DOUBLE) / CAST(count(value) AS DOUBLE) AS average
    FROM counted GROUP BY 1, 2, 3, 4
)
SELECT namespace, instance_id, metric, to_timestamp(b * 300) AS window_start, samples, average
FROM w
WHERE (b + 1) * 300000000 <= (SELECT max(epoch_us(ts)) FROM metric_samples) - 600000000
