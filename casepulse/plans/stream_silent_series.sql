-- Active periods of metric series that ended more than 15 minutes before the stream's watermark.
WITH counted AS (
    SELECT namespace, instance_id, metric, ts,
           ts - lag(ts) OVER (PARTITION BY namespace, instance_id, metric ORDER BY ts) > INTERVAL 900 SECONDS AS after_gap
    FROM metric_samples WHERE received_at - ts <= INTERVAL 10 MINUTES
), periods AS (
    SELECT *, count(*) FILTER (WHERE after_gap) OVER (PARTITION BY namespace, instance_id, metric ORDER BY ts) AS period FROM counted
)
SELECT namespace, instance_id, metric, min(ts) AS active_since, max(ts) AS silent_since, count(*) AS reports
FROM periods GROUP BY namespace, instance_id, metric, period
HAVING max(ts) + INTERVAL 900 SECONDS <= (SELECT max(ts) FROM metric_samples) - INTERVAL 10 MINUTES
