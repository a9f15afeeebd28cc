-- songs_per_artist: reference result over the delivery tables.
SELECT artist_id, CAST(count(DISTINCT song_id) AS BIGINT) AS n_songs FROM songs GROUP BY artist_id
