, one_user AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST, level NULLS LAST) = 1),
one_song AS (SELECT * FROM songs QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title NULLS LAST, artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) = 1),
one_artist AS (SELECT * FROM artists QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY name NULLS LAST, location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) = 1)
SELECT p.*, u.first_name, u.last_name, u.gender, s.title, s.year AS song_year, a.name AS artist_name, a.location AS artist_location,
    t.year, t.month, t.weekday
FROM songplays p
LEFT JOIN one_user u ON CAST(u.user_id AS VARCHAR) = p.user_id
LEFT JOIN one_song s ON s.song_id = p.song_id
LEFT JOIN one_artist a ON a.artist_id = p.artist_id
LEFT JOIN time_dim t ON t.start_time = p.start_time
