-- count_rows: reference result over the delivery tables.
SELECT CAST(count(*) AS BIGINT) AS n FROM staged_events
