-- CPU series whose newest 5-minute average in [as_of - 10 min, as_of) is above 70.
WITH recent AS (
    SELECT namespace, instance_id, metric,
           to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, value
    FROM metric_samples
    WHERE metric = 'cpu_usage' AND value IS NOT NULL
      AND ts >= TIMESTAMPTZ '2025-12-31 11:50:00+00' AND ts < TIMESTAMPTZ '2025-12-31 12:00:00+00'
), avgs AS (
    SELECT namespace, instance_id, metric, window_start,
           CAST(sum(value) AS DOUBLE) / CAST(count(value) AS DOUBLE) AS average
    FROM recent GROUP BY 1, 2, 3, 4
), newest AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, instance_id, metric ORDER BY window_start DESC) AS rn
    FROM avgs
)
SELECT namespace, instance_id, metric, window_start, average,
       printf('%s on %s/%s averaged %.2f over 5 minutes from %s, above the limit of %s',
              metric, namespace, instance_id, average,
              strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '70') AS message
FROM newest WHERE rn = 1 AND average > 70
