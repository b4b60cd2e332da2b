-- Per survey month: median lag (hours) from the case's latest interaction, share answered before it.
WITH s AS (
    SELECT DISTINCT ON (survey_id) survey_id, case_id, int_date FROM surveys
    WHERE case_id IS NOT NULL AND int_date IS NOT NULL
), l AS (
    SELECT case_id, max(int_date) AS last_date FROM interactions
    WHERE case_id IS NOT NULL AND int_date IS NOT NULL GROUP BY case_id
), lags AS (
    SELECT CAST(date_trunc('month', s.int_date AT TIME ZONE 'UTC') AS DATE) AS month,
           (epoch_us(s.int_date) - epoch_us(l.last_date)) / 3.6e9 AS lag_hours
    FROM s JOIN l ON s.case_id = l.case_id
)
SELECT month, CAST(count(*) AS BIGINT) AS surveys,
       quantile_disc(lag_hours, 0.5) AS median_lag_hours,
       avg(CASE WHEN lag_hours < 0 THEN 1.0 ELSE 0.0 END) AS share_before_last
FROM lags GROUP BY month
