-- populate_star: reference result over the delivery tables.
SELECT * FROM row_counts WHERE table_name NOT IN ('staging_events', 'staging_songs')
