-- Current gauge values per instance.
WITH cur AS (
    SELECT namespace, instance_id, metric,
           max_by(value, (ts, sample_id)) AS value
    FROM metric_samples
    WHERE metric IN ('cpu_usage', 'memory_usage', 'disk_usage') AND value IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT namespace, instance_id,
       max(value) FILTER (WHERE metric = 'cpu_usage') AS cpu_usage,
       max(value) FILTER (WHERE metric = 'memory_usage') AS memory_usage,
       max(value) FILTER (WHERE metric = 'disk_usage') AS disk_usage
FROM cur GROUP BY 1, 2
