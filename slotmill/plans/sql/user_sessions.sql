-- Sessions: a pause of more than 30 minutes between two events of a user starts a new one.
WITH e AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS starts
  FROM event_facts WHERE ts_ms <> 0 WINDOW w AS (PARTITION BY project, seq_uid ORDER BY ts_ms)
), s AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY project, seq_uid ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS n FROM e
)
SELECT project, seq_uid, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS events,
       sum(CASE WHEN starts_with(event, 'pay.gross.') THEN value ELSE 0 END)::BIGINT AS revenue_cents
FROM s GROUP BY project, seq_uid, n
