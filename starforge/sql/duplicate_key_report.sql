-- duplicate_key_report: reference result over the delivery tables.
SELECT * FROM (SELECT 'songplays' AS table_name, 'songplay_id' AS key_column, CAST(songplay_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS cnt
    FROM songplays GROUP BY songplay_id HAVING count(*) > 1 ORDER BY cnt DESC, songplay_id ASC NULLS FIRST LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'users' AS table_name, 'user_id' AS key_column, CAST(user_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS cnt
    FROM users GROUP BY user_id HAVING count(*) > 1 ORDER BY cnt DESC, user_id ASC NULLS FIRST LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'songs' AS table_name, 'song_id' AS key_column, CAST(song_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS cnt
    FROM songs GROUP BY song_id HAVING count(*) > 1 ORDER BY cnt DESC, song_id ASC NULLS FIRST LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'artists' AS table_name, 'artist_id' AS key_column, CAST(artist_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS cnt
    FROM artists GROUP BY artist_id HAVING count(*) > 1 ORDER BY cnt DESC, artist_id ASC NULLS FIRST LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'time' AS table_name, 'start_time' AS key_column, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS key_value, CAST(count(*) AS BIGINT) AS cnt
    FROM time_dim GROUP BY start_time HAVING count(*) > 1 ORDER BY cnt DESC, start_time ASC NULLS FIRST LIMIT 5)
