-- Share of each day's visiting users who also paid (pay.gross.*) that day.
WITH u AS (
  SELECT project, event_date, seq_uid,
         bool_or(starts_with(event, 'visit.')) AS active,
         bool_or(starts_with(event, 'pay.gross.')) AS paid
  FROM event_facts GROUP BY ALL
)
SELECT project, event_date, count(*) FILTER (WHERE active) AS active,
       count(*) FILTER (WHERE active AND paid) AS payers,
       (count(*) FILTER (WHERE active AND paid))::DOUBLE / count(*) FILTER (WHERE active) AS rate
FROM u GROUP BY project, event_date HAVING count(*) FILTER (WHERE active) > 0
