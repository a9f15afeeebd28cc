-- page_activity_per_day: reference result over the delivery tables.
SELECT CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS day, page,
    CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT userid) AS BIGINT) AS users
FROM staged_events GROUP BY 1, 2
