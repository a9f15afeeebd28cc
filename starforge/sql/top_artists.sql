-- top_artists: reference result over the delivery tables.
SELECT artist_id, CAST(count(*) AS BIGINT) AS plays FROM songplays GROUP BY artist_id ORDER BY plays DESC, artist_id ASC NULLS FIRST LIMIT 10
