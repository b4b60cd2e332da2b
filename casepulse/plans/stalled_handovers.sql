-- Hand-overs answered more than a day later, or not at all by the start of 2026.
WITH seen AS (
    SELECT * FROM interactions WHERE case_id IS NOT NULL AND int_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), answers AS (
    SELECT h.interaction_id, h.case_id, h.representative, h.int_date AS handed_over_at, min(a.int_date) AS answered_at
    FROM (SELECT DISTINCT * FROM seen WHERE interaction_type = 'rep_derivation') h
    LEFT JOIN seen a ON a.case_id = h.case_id AND a.int_date > h.int_date
    GROUP BY ALL
)
SELECT *, (epoch_us(coalesce(answered_at, TIMESTAMPTZ '2026-01-01 00:00:00+00')) - epoch_us(handed_over_at)) / 3.6e9 AS waited_hours
FROM answers WHERE waited_hours > 24
