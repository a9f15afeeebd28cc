-- enforce_not_null: reference result over the delivery tables.
SELECT 'songplays' AS table_name, 'start_time' AS column_name, CAST(count(*) FILTER (WHERE start_time IS NULL) AS BIGINT) AS violations FROM fact_rows
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM fact_rows
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM songs
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM artists
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM time_dim
