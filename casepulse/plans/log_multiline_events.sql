-- Multi-line events: continuation lines join the nearest preceding timestamped line of the file.
WITH l AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM log_lines
), s AS (
    SELECT *, regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1) AS t
    FROM l
), g AS (
    SELECT *, coalesce(max(CASE WHEN t <> '' THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING),
                       min(line_no) OVER (PARTITION BY file_name)) AS start_line
    FROM s
), heads AS (
    SELECT file_name, line_no AS start_line,
           CASE WHEN t <> '' THEN CAST(replace(replace(replace(t, 'T', ' '), 'Z', ''), '+00:00', '') AS TIMESTAMP) END AS ts,
           CASE WHEN regexp_matches(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) +(\S+) +\[([^\]]*)\](?: +(.*))?$', 's')
                THEN regexp_extract(line, '^(\S+(?: [0-9:]{8})?) +(\S+) +\[', 2) END AS level
    FROM s
)
SELECT g.file_name, g.start_line, any_value(h.ts) AS ts, any_value(h.level) AS level,
       CAST(count(*) AS INTEGER) AS line_count, string_agg(g.line, chr(10) ORDER BY g.line_no) AS text
FROM g JOIN heads h ON g.file_name = h.file_name AND g.start_line = h.start_line
GROUP BY g.file_name, g.start_line
