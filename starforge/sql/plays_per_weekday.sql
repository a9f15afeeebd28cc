-- plays_per_weekday: reference result over the delivery tables.
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS plays FROM songplays GROUP BY 1
