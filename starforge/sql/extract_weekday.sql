-- extract_weekday: reference result over the delivery tables.
SELECT start_time, weekday FROM time_dim
