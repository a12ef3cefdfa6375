-- Facts and late facts (dated before their batch) per project and batch date.
SELECT project, batch_date, count(*) AS facts,
       count(*) FILTER (WHERE event_date < batch_date) AS late,
       (count(*) FILTER (WHERE event_date < batch_date))::DOUBLE / count(*) AS share
FROM event_facts GROUP BY project, batch_date
