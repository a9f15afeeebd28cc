-- build_artists: reference result over the delivery tables.
SELECT * FROM artists
