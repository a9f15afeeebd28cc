-- derived_table: reference result over the delivery tables.
SELECT start_time FROM event_seconds
