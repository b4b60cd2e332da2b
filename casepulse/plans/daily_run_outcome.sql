-- One outcome per pipeline run from its stages' final attempts.
WITH final AS (
    SELECT run_date, pipeline, stage, max(attempt) AS fa FROM task_runs GROUP BY 1, 2, 3
), flags AS (
    SELECT f.run_date, f.pipeline, f.stage,
           bool_or(coalesce(lower(trim(t.state)) = 'failed', false)) AS failed,
           bool_or(coalesce(lower(trim(t.state)) = 'success', false)) AS success,
           bool_and(coalesce(lower(trim(t.state)) = 'upstream_failed', false)) AS blocked
    FROM final f JOIN task_runs t ON t.run_date = f.run_date AND t.pipeline = f.pipeline AND t.stage = f.stage AND t.attempt = f.fa
    GROUP BY 1, 2, 3
)
SELECT pipeline, run_date, CAST(count(*) AS INTEGER) AS stages,
       CAST(count(*) FILTER (WHERE failed) AS INTEGER) AS failed_stages,
       CAST(count(*) FILTER (WHERE blocked) AS INTEGER) AS blocked_stages,
       CASE WHEN count(*) FILTER (WHERE failed) > 0 THEN 'failed' WHEN bool_and(success) THEN 'success' ELSE 'unknown' END AS outcome
FROM flags GROUP BY 1, 2
