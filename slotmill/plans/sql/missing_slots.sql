-- Slots 0..287 of 2024-01-14 without a finish record.
SELECT DATE '2024-01-14' AS batch_date, s::INTEGER AS slot
FROM range(0, 288) t(s)
WHERE s NOT IN (SELECT slot FROM run_log WHERE batch_date = DATE '2024-01-14' AND status = 'finish')
