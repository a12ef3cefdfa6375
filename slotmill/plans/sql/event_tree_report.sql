-- Use of every beginning of an event name that ends in a dot.
WITH f AS (SELECT *, CASE WHEN event LIKE '%.' THEN event ELSE event || '.' END AS name FROM event_facts WHERE event <> ''
), l AS (
  SELECT DISTINCT project, CASE WHEN event LIKE '%.' THEN event ELSE event || '.' END AS name
  FROM event_catalog WHERE NOT deleted AND event <> ''
), n AS (SELECT project, name FROM f UNION SELECT project, name FROM l
), p AS (
  SELECT project, name, left(name, i::INT) AS node FROM n, range(1, length(name) + 1) t(i) WHERE name[i::INT] = '.'
), seen AS (SELECT DISTINCT project, name, true AS used FROM f
), by_node AS (
  SELECT project, node, count(*) AS names, count(*) FILTER (WHERE used IS NULL) AS unused FROM p LEFT JOIN seen USING (project, name) GROUP BY ALL
), facts AS (
  SELECT project, node, count(*) AS events, count(DISTINCT seq_uid) AS users, sum(value)::BIGINT AS total, max(event_date) AS last_date
  FROM p JOIN f USING (project, name) GROUP BY ALL
)
SELECT project, node, (length(node) - length(replace(node, '.', '')))::INT AS depth, names, unused, coalesce(events, 0) AS events,
       coalesce(users, 0) AS users, coalesce(total, 0) AS total, last_date
FROM by_node LEFT JOIN facts USING (project, node)
