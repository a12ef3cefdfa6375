-- Distinct users of each event family on a day and over the 7 and 30 days that end with it.
WITH d AS (SELECT DISTINCT project, event_date, split_part(event, '.', 1) AS family, seq_uid FROM event_facts
), days AS (SELECT DISTINCT project, event_date, family FROM d)
SELECT project, days.event_date, family, count(DISTINCT seq_uid) FILTER (WHERE d.event_date = days.event_date) AS users_1d,
       count(DISTINCT seq_uid) FILTER (WHERE d.event_date > days.event_date - 7) AS users_7d, count(DISTINCT seq_uid) AS users_30d
FROM days JOIN d USING (project, family) WHERE d.event_date BETWEEN days.event_date - 29 AND days.event_date GROUP BY ALL
