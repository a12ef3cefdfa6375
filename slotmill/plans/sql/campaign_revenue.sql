-- Users, payers and revenue of each referrer property and text; users without any are one row.
WITH u AS (SELECT project, seq_uid FROM profile_values UNION SELECT project, seq_uid FROM event_facts
), s AS (
  SELECT DISTINCT project, seq_uid, prop, val_str AS source FROM profile_values
  WHERE prop IN ('ref', 'ref0', 'ref1', 'ref2', 'ref3', 'ref4') AND trim(val_str) <> ''
), a AS (
  SELECT project, seq_uid, bool_or(starts_with(event, 'visit.')) AS visited, bool_or(starts_with(event, 'pay.gross.')) AS paid,
         sum(value) FILTER (WHERE starts_with(event, 'pay.gross.')) AS revenue
  FROM event_facts GROUP BY ALL
)
SELECT project, coalesce(prop, 'none') AS prop, coalesce(source, '') AS source, count(*) AS users,
       count(*) FILTER (WHERE visited) AS visitors, count(*) FILTER (WHERE paid) AS payers,
       coalesce(sum(revenue), 0)::BIGINT AS revenue_cents, coalesce(sum(revenue), 0)::BIGINT / count(*) AS revenue_per_user
FROM u LEFT JOIN s USING (project, seq_uid) LEFT JOIN a USING (project, seq_uid) GROUP BY 1, 2, 3
