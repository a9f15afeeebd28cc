-- filter_equals: reference result over the delivery tables.
SELECT * FROM staged_events WHERE page = 'NextSong'
