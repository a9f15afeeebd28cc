-- star_integrity_check: reference result over the delivery tables.
SELECT 'time' AS check_name, CAST(count(*) AS BIGINT) AS orphans FROM songplays p
    WHERE NOT EXISTS (SELECT 1 FROM time_dim t WHERE t.start_time = p.start_time)
UNION ALL SELECT 'users', count(*) FROM songplays p WHERE NOT EXISTS (SELECT 1 FROM users u WHERE CAST(u.user_id AS VARCHAR) = p.user_id)
UNION ALL SELECT 'songs', count(*) FROM songplays p WHERE NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = p.song_id)
UNION ALL SELECT 'artists', count(*) FROM songplays p WHERE NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = p.artist_id)
