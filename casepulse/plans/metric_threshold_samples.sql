-- CPU samples strictly above 70.
SELECT sample_id, ts, namespace, instance_id, metric, value FROM metric_samples
WHERE metric = 'cpu_usage' AND value > 70
