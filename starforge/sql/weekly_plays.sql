-- weekly_plays: reference result over the delivery tables.
SELECT t.year, t.week, CAST(count(*) AS BIGINT) AS plays
FROM songplays p JOIN time_dim t ON p.start_time = t.start_time GROUP BY t.year, t.week
