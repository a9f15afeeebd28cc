-- extract_year: reference result over the delivery tables.
SELECT start_time, year FROM time_dim
