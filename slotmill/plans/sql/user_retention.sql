-- Users of each registration day who visit again n days later.
WITH r AS (
  SELECT project, seq_uid, try_strptime(lpad((any_value(val_long) // 1000000)::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS reg_date
  FROM profile_values WHERE prop = 'register_time' AND val_long IS NOT NULL GROUP BY project, seq_uid
), c AS (SELECT project, reg_date, count(*) AS cohort_size FROM r WHERE reg_date IS NOT NULL GROUP BY ALL
), v AS (SELECT DISTINCT project, seq_uid, event_date FROM event_facts WHERE starts_with(event, 'visit.'))
SELECT project, reg_date, (event_date - reg_date)::INT AS day_no, cohort_size, count(*) AS returned, count(*) / cohort_size AS rate
FROM v JOIN r USING (project, seq_uid) JOIN c USING (project, reg_date)
WHERE event_date >= reg_date GROUP BY 1, 2, 3, 4
