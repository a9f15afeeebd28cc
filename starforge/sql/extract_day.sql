-- extract_day: reference result over the delivery tables.
SELECT start_time, day FROM time_dim
