-- extract_month: reference result over the delivery tables.
SELECT start_time, month FROM time_dim
