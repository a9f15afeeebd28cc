-- session_lengths: reference result over the delivery tables.
SELECT userid, sessionid,
    make_timestamp(((min(ts) - ((min(ts) % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time,
    CAST(max(ts) - min(ts) AS BIGINT) AS duration_ms, CAST(count(*) AS BIGINT) AS events
FROM (SELECT DISTINCT * FROM staged_events) GROUP BY userid, sessionid
