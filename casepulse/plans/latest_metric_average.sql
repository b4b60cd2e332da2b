-- Newest five-minute average of every series.
WITH a AS (
    SELECT namespace, instance_id, metric, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start,
           CAST(sum(value) AS DOUBLE) / CAST(count(value) AS DOUBLE) AS average, CAST(count(value) AS BIGINT) AS samples
    FROM metric_samples WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4
), r AS (SELECT *, row_number() OVER (PARTITION BY namespace, instance_id, metric ORDER BY window_start DESC) AS rn FROM a)
SELECT namespace, instance_id, metric, window_start, average, samples FROM r WHERE rn = 1
