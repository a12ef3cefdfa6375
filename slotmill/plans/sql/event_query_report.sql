-- Count, value sum and distinct users per project and day of pay.gross.* facts
-- dated 2024-01-03..2024-01-10.
SELECT project, event_date, count(*) AS events, sum(value)::BIGINT AS total,
       count(DISTINCT seq_uid) AS users
FROM event_facts
WHERE event_date BETWEEN DATE '2024-01-03' AND DATE '2024-01-10'
  AND starts_with(event, 'pay.gross.')
GROUP BY project, event_date
