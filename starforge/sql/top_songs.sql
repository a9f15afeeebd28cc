-- top_songs: reference result over the delivery tables.
SELECT song_id, CAST(count(*) AS BIGINT) AS plays FROM songplays GROUP BY song_id ORDER BY plays DESC, song_id ASC NULLS FIRST LIMIT 10
