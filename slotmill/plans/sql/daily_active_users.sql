-- Distinct visiting users and visit rows per project and day.
SELECT project, event_date, count(DISTINCT seq_uid) AS users, count(*) AS visits
FROM event_facts WHERE starts_with(event, 'visit.') GROUP BY project, event_date
