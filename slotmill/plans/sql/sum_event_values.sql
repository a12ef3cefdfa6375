-- pay.gross.* value sums for every project and every day of 2024-01-01..2024-01-14.
WITH grid AS (
  SELECT p.project, d::DATE AS event_date
  FROM (SELECT DISTINCT project FROM event_facts) p,
       generate_series(DATE '2024-01-01', DATE '2024-01-14', INTERVAL 1 DAY) g(d)
), sums AS (
  SELECT project, event_date, sum(value) AS total FROM event_facts
  WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-14' AND starts_with(event, 'pay.gross.')
  GROUP BY project, event_date
)
SELECT g.project, g.event_date, coalesce(s.total, 0)::BIGINT AS total
FROM grid g LEFT JOIN sums s USING (project, event_date)
