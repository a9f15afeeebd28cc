-- group_count: reference result over the delivery tables.
SELECT page, CAST(count(*) AS BIGINT) AS cnt FROM staged_events GROUP BY page
