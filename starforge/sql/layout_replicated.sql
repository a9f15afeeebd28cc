-- layout_replicated: reference result over the delivery tables.
SELECT p.songplay_id, p.artist_id, a.name, a.location
FROM songplays p JOIN artists a ON p.artist_id = a.artist_id
