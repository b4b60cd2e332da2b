-- Interactions with the month of the interaction date.
SELECT *, CAST(date_trunc('month', int_date AT TIME ZONE 'UTC') AS DATE) AS month FROM interactions
