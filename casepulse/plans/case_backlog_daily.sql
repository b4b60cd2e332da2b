-- Daily case balances, from the state of every case at the end of every day.
WITH seen AS (
    SELECT case_id, int_date, int_date::DATE AS day, interaction_type FROM interactions
    WHERE case_id IS NOT NULL AND int_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM seen
), latest AS (
    SELECT c.day, s.case_id, min(s.day) AS first_day, max(s.int_date) AS at
    FROM calendar c JOIN seen s ON s.day <= c.day GROUP BY ALL
), states AS (
    SELECT l.day, l.case_id, l.first_day, bool_or(coalesce(s.interaction_type, '') = 'closure') AS closed
    FROM latest l JOIN seen s ON s.case_id = l.case_id AND s.int_date = l.at GROUP BY ALL
)
SELECT t.day, count(*) FILTER (WHERE t.first_day = t.day) AS new_cases,
       count(*) FILTER (WHERE t.closed AND (t.first_day = t.day OR NOT y.closed)) AS closed_cases,
       count(*) FILTER (WHERE NOT t.closed AND y.closed) AS reopened_cases,
       count(*) FILTER (WHERE NOT t.closed) AS open_cases
FROM states t LEFT JOIN states y ON y.case_id = t.case_id AND y.day = t.day - 1
GROUP BY t.day
