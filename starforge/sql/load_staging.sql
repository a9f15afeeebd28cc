-- load_staging: reference result over the delivery tables.
SELECT * FROM row_counts WHERE table_name IN ('staging_events', 'staging_songs')
