-- Users with a milestone fact in 2024-01-01..2024-01-14.
SELECT DISTINCT project, seq_uid FROM event_facts
WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-14' AND starts_with(event, 'milestone.')
