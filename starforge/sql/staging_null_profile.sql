-- staging_null_profile: reference result over the delivery tables.
SELECT 'artist' AS column_name, CAST(count(*) FILTER (WHERE artist IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'auth' AS column_name, CAST(count(*) FILTER (WHERE auth IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'firstName' AS column_name, CAST(count(*) FILTER (WHERE firstName IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'itemInSession' AS column_name, CAST(count(*) FILTER (WHERE itemInSession IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'lastName' AS column_name, CAST(count(*) FILTER (WHERE lastName IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'length' AS column_name, CAST(count(*) FILTER (WHERE length IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'level' AS column_name, CAST(count(*) FILTER (WHERE level IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'location' AS column_name, CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'method' AS column_name, CAST(count(*) FILTER (WHERE method IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'page' AS column_name, CAST(count(*) FILTER (WHERE page IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'registration' AS column_name, CAST(count(*) FILTER (WHERE registration IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'sessionid' AS column_name, CAST(count(*) FILTER (WHERE sessionid IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'song' AS column_name, CAST(count(*) FILTER (WHERE song IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'ts' AS column_name, CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'userAgent' AS column_name, CAST(count(*) FILTER (WHERE userAgent IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
UNION ALL SELECT 'userid' AS column_name, CAST(count(*) FILTER (WHERE userid IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS total_rows FROM staged_events
