-- project_rename: reference result over the delivery tables.
SELECT artist_id, artist_name AS name, artist_location AS location,
    artist_latitude AS latitude, artist_longitude AS longitude FROM staged_songs
