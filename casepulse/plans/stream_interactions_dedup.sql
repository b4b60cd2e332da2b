-- Final landed interactions: one row per interaction id (copies of an id are identical rows).
SELECT DISTINCT * FROM interactions
