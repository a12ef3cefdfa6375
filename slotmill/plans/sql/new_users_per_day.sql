-- Users registered per project and day (date part of yyyyMMddHHmmss).
SELECT project, try_strptime(lpad((val_long // 1000000)::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS reg_date,
       count(DISTINCT seq_uid) AS users
FROM profile_values WHERE prop = 'register_time' AND val_long IS NOT NULL
GROUP BY ALL
