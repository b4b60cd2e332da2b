-- Exact median and 95th percentile duration of successful stage attempts per stage.
WITH d AS (
    SELECT stage, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM task_runs
    WHERE lower(trim(state)) = 'success' AND started_at IS NOT NULL AND ended_at IS NOT NULL
)
SELECT stage, CAST(count(*) AS BIGINT) AS attempts,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS p95_seconds
FROM d GROUP BY stage
