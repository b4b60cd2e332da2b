-- Cases reopened after more than seven quiet days.
WITH d AS (
    SELECT DISTINCT case_id, int_date FROM interactions
    WHERE case_id IS NOT NULL AND int_date IS NOT NULL
), g AS (
    SELECT case_id, int_date,
           epoch_us(int_date) - epoch_us(lag(int_date) OVER (PARTITION BY case_id ORDER BY int_date)) AS gap_us
    FROM d
)
SELECT case_id, CAST(count(*) AS INTEGER) AS reopens, min(int_date) AS first_reopen_at
FROM g WHERE gap_us > 604800000000 GROUP BY case_id
