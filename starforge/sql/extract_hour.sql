-- extract_hour: reference result over the delivery tables.
SELECT start_time, hour FROM time_dim
