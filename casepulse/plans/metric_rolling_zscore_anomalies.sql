-- CPU bucket averages more than three standard deviations from the previous twelve buckets.
WITH b AS (
    SELECT namespace, instance_id, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start,
           CAST(sum(value) AS DOUBLE) / CAST(count(value) AS DOUBLE) AS average
    FROM metric_samples WHERE metric = 'cpu_usage' AND value IS NOT NULL GROUP BY 1, 2, 3
), w AS (
    SELECT *,
           count(average) OVER p AS k, avg(average) OVER p AS baseline_mean, stddev_pop(average) OVER p AS baseline_std
    FROM b
    WINDOW p AS (PARTITION BY namespace, instance_id ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT namespace, instance_id, window_start, average, baseline_mean, baseline_std,
       (average - baseline_mean) / baseline_std AS z
FROM w WHERE k = 12 AND baseline_std > 0 AND abs((average - baseline_mean) / baseline_std) > 3
