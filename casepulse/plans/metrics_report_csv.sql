-- Current gauge values as CSV text: one row per instance and gauge, two decimals.
SELECT namespace, instance_id, metric, CAST(max_by(value, (ts, sample_id)) AS VARCHAR) AS value
FROM metric_samples
WHERE metric IN ('cpu_usage', 'memory_usage', 'disk_usage') AND value IS NOT NULL
GROUP BY 1, 2, 3
