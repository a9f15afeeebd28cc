, gone AS (SELECT DISTINCT userid FROM staged_events WHERE userid IS NOT NULL AND page = 'Cancellation Confirmation'),
kept AS (SELECT * FROM staged_events WHERE userid IS NULL OR userid NOT IN (SELECT userid FROM gone)),
removed AS (
    SELECT 'staging_events' AS table_name, (SELECT count(*) FROM staged_events) - (SELECT count(*) FROM kept) AS removed
    UNION ALL SELECT 'users', count(*) FROM users WHERE user_id IN (SELECT userid FROM gone)
    UNION ALL SELECT 'songplays', count(*) FROM songplays WHERE CAST(user_id AS INTEGER) IN (SELECT userid FROM gone)
    UNION ALL SELECT 'time', (SELECT count(*) FROM event_seconds) - (SELECT count(DISTINCT coalesce(ts // 1000, -1)) FROM kept)
)
SELECT table_name, row_count, CAST(coalesce(removed, 0) AS BIGINT) AS removed FROM row_counts LEFT JOIN removed USING (table_name)
