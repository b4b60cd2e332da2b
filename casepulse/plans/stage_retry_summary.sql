-- Per pipeline stage: runs, retried, recovered and finally failed runs.
WITH final AS (
    SELECT run_date, pipeline, stage, max(attempt) AS fa FROM task_runs GROUP BY 1, 2, 3
), flags AS (
    SELECT f.pipeline, f.stage, f.fa,
           bool_or(lower(trim(t.state)) = 'failed') AS failed, bool_or(lower(trim(t.state)) = 'success') AS success
    FROM final f JOIN task_runs t ON t.run_date = f.run_date AND t.pipeline = f.pipeline AND t.stage = f.stage AND t.attempt = f.fa
    GROUP BY f.run_date, f.pipeline, f.stage, f.fa
)
SELECT pipeline, stage, CAST(count(*) AS BIGINT) AS stage_runs,
       CAST(count(*) FILTER (WHERE fa >= 2) AS BIGINT) AS retried_runs,
       CAST(count(*) FILTER (WHERE fa >= 2 AND coalesce(success, false)) AS BIGINT) AS recovered_runs,
       CAST(count(*) FILTER (WHERE fa >= 2 AND coalesce(failed, false)) AS BIGINT) AS failed_runs,
       CAST(count(*) FILTER (WHERE fa >= 2) AS DOUBLE) / count(*) AS retry_rate
FROM flags GROUP BY 1, 2
