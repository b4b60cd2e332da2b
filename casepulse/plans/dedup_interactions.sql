-- Interactions without redelivered copies.
SELECT DISTINCT * FROM interactions
