-- State of every series watched by the two default rules at 2025-12-31 12:00 UTC.
WITH rules(rule, metric, wanted, period, since) AS (
    VALUES ('cpu', 'cpu_usage', NULL, 300, TIMESTAMPTZ '2025-12-31 11:50:00+00'),
           ('memory', 'memory_usage', 'i-09e3779b97f4a7c15', 3600, TIMESTAMPTZ '2025-12-30 12:00:00+00')
), watched AS (
    SELECT DISTINCT rule, 'hosts' AS namespace, instance_id, r.metric, period, since
    FROM rules r JOIN metric_samples s ON r.wanted IS NULL AND s.namespace = 'hosts' AND s.metric = r.metric
    UNION ALL SELECT rule, 'hosts', wanted, metric, period, since FROM rules WHERE wanted IS NOT NULL
), buckets AS (
    SELECT w.rule, w.instance_id, to_timestamp(epoch(s.ts)::BIGINT // period * period) AS start, avg(s.value::DOUBLE) AS average
    FROM watched w JOIN (SELECT * REPLACE (date_trunc('second', ts) AS ts), ts AS at FROM metric_samples) s
      ON s.namespace = w.namespace AND s.metric = w.metric AND s.instance_id = w.instance_id
    WHERE s.value IS NOT NULL AND s.at >= since AND s.at < TIMESTAMPTZ '2025-12-31 12:00:00+00'
    GROUP BY ALL
), newest AS (
    SELECT * FROM buckets QUALIFY row_number() OVER (PARTITION BY rule, instance_id ORDER BY start DESC) = 1
)
SELECT w.rule, w.namespace, w.instance_id, w.metric,
       CASE WHEN n.start IS NULL THEN 'no_data' WHEN n.average > 70 THEN 'alarm' ELSE 'ok' END AS state,
       n.start AS window_start, n.average
FROM watched w LEFT JOIN newest n USING (rule, instance_id)
