-- Facts dated before their batch date with the days of delay.
SELECT project, event_date, batch_date, slot, event, seq_uid, ts_ms,
       (batch_date - event_date)::INTEGER AS days_late
FROM event_facts WHERE event_date < batch_date
