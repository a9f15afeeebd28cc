-- incremental_refresh: reference result over the delivery tables.
, days AS (
    SELECT DISTINCT CAST(replace(regexp_extract(file_path, '\d{4}/\d{2}/\d{2}'), '/', '-') AS DATE) AS delivery_day, file_path
    FROM log_lines
),
dated AS (
    SELECT delivery_day, e.*, make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time
    FROM staged_event_files e JOIN days USING (file_path)
),
plays AS (
    SELECT start_time, userid, level, song_id, artist_id, sessionid, location, userAgent, min(delivery_day) AS delivery_day
    FROM dated e JOIN staged_songs s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
    WHERE page = 'NextSong' GROUP BY ALL
),
listeners AS (
    SELECT userid, firstName, lastName, gender, level, min(delivery_day) AS delivery_day
    FROM dated WHERE userid IS NOT NULL GROUP BY ALL
),
seconds AS (SELECT start_time, min(delivery_day) AS delivery_day FROM dated GROUP BY start_time)
SELECT delivery_day,
    (SELECT count(*) FROM dated x WHERE x.delivery_day = d.delivery_day) AS events,
    (SELECT count(*) FROM plays x WHERE x.delivery_day = d.delivery_day) AS new_plays,
    (SELECT count(*) FROM listeners x WHERE x.delivery_day = d.delivery_day) AS new_users,
    (SELECT count(*) FROM seconds x WHERE x.delivery_day = d.delivery_day) AS new_seconds
FROM (SELECT DISTINCT delivery_day FROM days) d
