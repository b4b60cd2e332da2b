-- Log lines as structured records.
WITH parsed AS (
    SELECT *,
           regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1) AS lead,
           regexp_matches(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) +(\S+) +\[([^\]]*)\](?: +(.*))?$', 's') AS matched,
           regexp_extract(line, '^(\S+(?: [0-9:]{8})?) +(\S+) +\[([^\]]*)\](?: +(.*))?$', 2, 's') AS lvl,
           regexp_extract(line, '^(\S+(?: [0-9:]{8})?) +(\S+) +\[([^\]]*)\](?: +(.*))?$', 3, 's') AS svc,
           regexp_extract(line, '^(\S+(?: [0-9:]{8})?) +(\S+) +\[([^\]]*)\](?: +(.*))?$', 4, 's') AS msg
    FROM log_lines
), stamped AS (
    SELECT *, CASE WHEN lead <> '' THEN CAST(CAST(replace(replace(replace(lead, 'T', ' '), 'Z', ''), '+00:00', '') AS TIMESTAMP) AS TIMESTAMP) END AS lead_ts
    FROM parsed
)
SELECT line_id, file_name, line_no,
       CASE WHEN matched THEN lead_ts END AS ts,
       CASE WHEN matched THEN lvl END AS level,
       CASE WHEN matched THEN svc END AS service,
       CASE WHEN matched THEN msg ELSE line END AS message
FROM stamped
