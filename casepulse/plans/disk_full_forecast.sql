-- Days until each disk is full on the straight line through its usage.
WITH used AS (
    SELECT namespace, instance_id, ts, value::DOUBLE AS value, max(ts) OVER (PARTITION BY namespace, instance_id) AS last_ts
    FROM metric_samples WHERE metric = 'disk_usage' AND value BETWEEN 0 AND 100
), lines AS (
    SELECT namespace, instance_id, last_ts,
           regr_slope(value, (epoch_us(ts) - epoch_us(last_ts)) / 8.64e10) AS growth_per_day,
           regr_intercept(value, (epoch_us(ts) - epoch_us(last_ts)) / 8.64e10) AS level,
           bool_or(ts = last_ts AND value = 100) AS is_full
    FROM used GROUP BY ALL HAVING count(DISTINCT ts) > 1
)
SELECT namespace, instance_id, last_ts, growth_per_day,
       CASE WHEN is_full THEN 0 WHEN growth_per_day >= 0.001 THEN greatest(0, (100 - level) / growth_per_day) END AS days_to_full
FROM lines
