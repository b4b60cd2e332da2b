-- One alert per log line mentioning 'Error' (case-sensitive), quoting the line.
WITH lead AS (
    SELECT *, regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1) AS t
    FROM log_lines WHERE contains(line, 'Error')
)
SELECT line_id,
       CASE WHEN t <> '' THEN CAST(replace(replace(replace(t, 'T', ' '), 'Z', ''), '+00:00', '') AS TIMESTAMP) END AS ts,
       'log' AS kind, file_name AS source, line,
       printf('Log error in %s', file_name) AS subject,
       printf('Error found in log %s: %s', file_name, line) AS message
FROM lead
