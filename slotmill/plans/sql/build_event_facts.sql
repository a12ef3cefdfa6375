-- Facts without empty names or the bare update., dated at UTC+8.
SELECT project, CAST(to_timestamp((ts_ms + 28800000) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       event, sampling_uid, seq_uid, ts_ms, value
FROM event_facts WHERE event <> '' AND event <> 'update.'
