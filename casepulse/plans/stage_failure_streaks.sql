-- Streaks of two or more consecutive days on which a stage's final attempt (beyond one retry) failed.
WITH final AS (
    SELECT run_date, pipeline, stage, max(attempt) AS fa FROM task_runs GROUP BY 1, 2, 3
), failed AS (
    SELECT f.pipeline, f.stage, f.run_date FROM final f
    WHERE f.fa > 1 AND EXISTS (SELECT 1 FROM task_runs t WHERE t.run_date = f.run_date AND t.pipeline = f.pipeline
                               AND t.stage = f.stage AND t.attempt = f.fa AND lower(trim(t.state)) = 'failed')
), islands AS (
    SELECT *, (run_date - DATE '1970-01-01') - row_number() OVER (PARTITION BY pipeline, stage ORDER BY run_date) AS grp
    FROM failed
)
SELECT pipeline, stage, min(run_date) AS start_date, max(run_date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM islands GROUP BY pipeline, stage, grp HAVING count(*) >= 2
