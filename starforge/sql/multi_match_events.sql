-- multi_match_events: reference result over the delivery tables.
SELECT userid, sessionid, ts, song, artist, length, CAST(count(DISTINCT song_id) AS BIGINT) AS n_songs
FROM matched WHERE page = 'NextSong' GROUP BY userid, sessionid, ts, song, artist, length HAVING count(DISTINCT song_id) >= 2
