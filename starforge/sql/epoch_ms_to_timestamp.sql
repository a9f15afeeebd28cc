-- epoch_ms_to_timestamp: reference result over the delivery tables.
SELECT DISTINCT ts, make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time
FROM staged_events WHERE ts IS NOT NULL
