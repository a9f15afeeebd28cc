-- extract_week: reference result over the delivery tables.
SELECT start_time, week FROM time_dim
