-- Silences longer than fifteen minutes between consecutive reports of a series.
WITH t AS (SELECT DISTINCT namespace, instance_id, metric, ts FROM metric_samples),
g AS (SELECT namespace, instance_id, metric,
             lag(ts) OVER (PARTITION BY namespace, instance_id, metric ORDER BY ts) AS gap_start, ts AS gap_end
      FROM t)
SELECT namespace, instance_id, metric, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 900000000
