-- Runs of three or more consecutive CPU buckets averaging above 70.
WITH b AS (
    SELECT namespace, instance_id, floor(epoch_us(ts) / 300000000) AS idx,
           CAST(sum(value) AS DOUBLE) / CAST(count(value) AS DOUBLE) AS average
    FROM metric_samples WHERE metric = 'cpu_usage' AND value IS NOT NULL GROUP BY 1, 2, 3
), breach AS (
    SELECT *, idx - row_number() OVER (PARTITION BY namespace, instance_id ORDER BY idx) AS run
    FROM b WHERE average > 70
)
SELECT namespace, instance_id, to_timestamp(min(idx) * 300) AS episode_start,
       to_timestamp((max(idx) + 1) * 300) AS episode_end, CAST(count(*) AS INTEGER) AS buckets,
       max(average) AS peak_average
FROM breach GROUP BY namespace, instance_id, run HAVING count(*) >= 3
