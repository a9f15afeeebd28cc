-- join_composite_key: reference result over the delivery tables.
SELECT userid, sessionid, ts, page, song_id, artist_id FROM matched
