-- plays_per_hour: reference result over the delivery tables.
SELECT CAST(hour(start_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS plays FROM songplays GROUP BY 1
