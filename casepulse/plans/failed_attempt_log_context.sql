-- For every failed stage attempt: log lines, error lines and first error while it ran.
WITH failed AS (
    SELECT DISTINCT run_id, run_date, pipeline, stage, attempt, started_at, ended_at FROM task_runs
    WHERE lower(trim(state)) = 'failed' AND started_at IS NOT NULL AND ended_at IS NOT NULL
), parts AS (
    SELECT line_id, regexp_extract(line, '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{3}Z|\+00:00)?) +(\S+) +\[[^\]]*\](?: +(.*))?$', ['at', 'level', 'message'], 's') AS p
    FROM log_lines
), lines AS (
    SELECT line_id, p.level AS level, p.message AS message,
           CAST(regexp_replace(replace(p.at, 'T', ' '), '(Z|\+00:00)$', '') AS TIMESTAMP) AS ts
    FROM parts WHERE p.at <> '' AND (contains(p.at, 'T') = (p.at LIKE '%Z' OR p.at LIKE '%+00:00'))
)
SELECT f.run_id, f.run_date, f.pipeline, f.stage, f.attempt, count(l.line_id) AS log_lines,
       count(*) FILTER (WHERE l.level = 'ERROR') AS error_lines,
       first(l.message ORDER BY l.ts, l.line_id) FILTER (WHERE l.level = 'ERROR') AS first_error
FROM failed f LEFT JOIN lines l ON l.ts BETWEEN f.started_at::TIMESTAMP AND f.ended_at::TIMESTAMP
GROUP BY ALL
