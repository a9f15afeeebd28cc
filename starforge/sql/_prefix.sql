-- Shared definitions (DuckDB): staged rows and the five star tables, as the jobs define them.
WITH
log_text AS (
    SELECT file_path, line_no, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t
    FROM log_lines
),
event_lines AS (SELECT file_path, line_no, t FROM log_text WHERE t <> ''),
staged_event_files AS (
    SELECT
        file_path,
        json_extract_string(t, '$.artist') AS artist,
        json_extract_string(t, '$.auth') AS auth,
        json_extract_string(t, '$.firstName') AS firstName,
        json_extract_string(t, '$.gender') AS gender,
        CAST(NULLIF(json_extract_string(t, '$.itemInSession'), '') AS INTEGER) AS itemInSession,
        json_extract_string(t, '$.lastName') AS lastName,
        CAST(trunc(CAST(NULLIF(json_extract_string(t, '$.length'), '') AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS length,
        json_extract_string(t, '$.level') AS level,
        json_extract_string(t, '$.location') AS location,
        json_extract_string(t, '$.method') AS method,
        json_extract_string(t, '$.page') AS page,
        CAST(trunc(CAST(NULLIF(json_extract_string(t, '$.registration'), '') AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS registration,
        CAST(NULLIF(json_extract_string(t, '$.sessionId'), '') AS INTEGER) AS sessionid,
        json_extract_string(t, '$.song') AS song,
        CAST(NULLIF(json_extract_string(t, '$.status'), '') AS INTEGER) AS status,
        CAST(NULLIF(json_extract_string(t, '$.ts'), '') AS BIGINT) AS ts,
        json_extract_string(t, '$.userAgent') AS userAgent,
        CAST(NULLIF(json_extract_string(t, '$.userId'), '') AS INTEGER) AS userid
    FROM event_lines
),
staged_events AS (SELECT * EXCLUDE (file_path) FROM staged_event_files),
staged_songs AS (
    SELECT
        json_extract_string(body, '$.song_id') AS song_id,
        json_extract_string(body, '$.title') AS title,
        CAST(NULLIF(json_extract_string(body, '$.num_songs'), '') AS INTEGER) AS num_songs,
        json_extract_string(body, '$.artist_id') AS artist_id,
        CAST(trunc(CAST(NULLIF(json_extract_string(body, '$.artist_latitude'), '') AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS artist_latitude,
        CAST(trunc(CAST(NULLIF(json_extract_string(body, '$.artist_longitude'), '') AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS artist_longitude,
        json_extract_string(body, '$.artist_location') AS artist_location,
        json_extract_string(body, '$.artist_name') AS artist_name,
        CAST(trunc(CAST(NULLIF(json_extract_string(body, '$.duration'), '') AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS duration,
        CAST(NULLIF(json_extract_string(body, '$.year'), '') AS INTEGER) AS year
    FROM song_docs
),
event_seconds AS (
    SELECT DISTINCT make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time
    FROM staged_events
),
matched AS (
    SELECT e.*, s.song_id, s.artist_id
    FROM staged_events e
    JOIN staged_songs s
      ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
),
fact_rows AS (
    SELECT DISTINCT
        make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time,
        CAST(userid AS VARCHAR) AS user_id,
        level, song_id, artist_id, sessionid AS session_id, location, userAgent AS user_agent
    FROM matched
    WHERE page = 'NextSong'
),
songplays AS (
    SELECT
        CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
            song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
            user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
        start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM fact_rows
),
users AS (
    SELECT DISTINCT userid AS user_id, firstName AS first_name, lastName AS last_name, gender, level
    FROM staged_events WHERE userid IS NOT NULL
),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs),
artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
    FROM staged_songs
),
time_dim AS (
    SELECT start_time,
        CAST(hour(start_time) AS INTEGER) AS hour,
        CAST(day(start_time) AS INTEGER) AS day,
        CAST(weekofyear(start_time) AS INTEGER) AS week,
        CAST(month(start_time) AS INTEGER) AS month,
        CAST(year(start_time) AS INTEGER) AS year,
        CAST(dayofweek(start_time) AS INTEGER) AS weekday
    FROM event_seconds
),
row_counts AS (
    SELECT 'staging_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staged_events
    UNION ALL SELECT 'staging_songs', count(*) FROM staged_songs
    UNION ALL SELECT 'songplays', count(*) FROM songplays
    UNION ALL SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'songs', count(*) FROM songs
    UNION ALL SELECT 'artists', count(*) FROM artists
    UNION ALL SELECT 'time', count(*) FROM time_dim
)
