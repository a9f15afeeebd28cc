-- distinct_rows: reference result over the delivery tables.
SELECT DISTINCT * FROM staged_songs
