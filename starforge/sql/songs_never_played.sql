-- songs_never_played: reference result over the delivery tables.
SELECT DISTINCT song_id FROM songs s
WHERE NOT EXISTS (SELECT 1 FROM songplays p WHERE p.song_id = s.song_id)
