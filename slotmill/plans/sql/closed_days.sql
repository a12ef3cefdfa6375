-- Per date: slot 287 finished for all projects, and slots without a finish record.
SELECT batch_date,
       bool_or(slot = 287 AND status = 'finish' AND all_projects) AS closed,
       (288 - count(DISTINCT slot) FILTER (WHERE status = 'finish' AND slot BETWEEN 0 AND 287))::BIGINT AS gaps
FROM run_log GROUP BY batch_date
