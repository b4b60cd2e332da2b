-- Five-minute averages of every metric series.
SELECT namespace, instance_id, metric, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start,
       CAST(count(value) AS BIGINT) AS samples,
       CAST(sum(value) AS DOUBLE) / CAST(count(value) AS DOUBLE) AS average,
       min(value) AS min_value, max(value) AS max_value
FROM metric_samples GROUP BY 1, 2, 3, 4
