-- Final stage failure alerts: final attempt above 1 with a failed row at it.
WITH final AS (
    SELECT run_date, pipeline, stage, max(attempt) AS attempts FROM task_runs GROUP BY 1, 2, 3
)
SELECT f.run_date, f.pipeline, f.stage, CAST(f.attempts AS INTEGER) AS attempts
FROM final f
WHERE f.attempts > 1 AND EXISTS (
    SELECT 1 FROM task_runs t WHERE t.run_date = f.run_date AND t.pipeline = f.pipeline AND t.stage = f.stage
      AND t.attempt = f.attempts AND lower(trim(t.state)) = 'failed')
