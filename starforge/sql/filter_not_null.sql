-- filter_not_null: reference result over the delivery tables.
SELECT * FROM staged_events WHERE userid IS NOT NULL
