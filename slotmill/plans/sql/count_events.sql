-- Visit facts per project, day and name over 2024-01-01..2024-01-14.
SELECT project, event_date, event, count(*) AS events
FROM event_facts
WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-14'
  AND starts_with(event, 'visit.')
GROUP BY project, event_date, event
