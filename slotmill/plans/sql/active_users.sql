-- Users whose last login lies in [2023-11-15 00:00, 2024-01-13 16:00) as yyyyMMddHHmmss.
SELECT DISTINCT project, seq_uid FROM profile_values
WHERE prop = 'last_login_time' AND val_long >= 20231115000000 AND val_long < 20240113160000
