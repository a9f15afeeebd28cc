-- match_statistics: reference result over the delivery tables.
SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM staged_events WHERE page = 'NextSong') AS nextsong_events,
    (SELECT CAST(count(*) AS BIGINT) FROM staged_events e WHERE page = 'NextSong' AND EXISTS (
        SELECT 1 FROM staged_songs s WHERE e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration)) AS matched_events,
    (SELECT CAST(count(*) AS BIGINT) FROM matched WHERE page = 'NextSong') AS joined_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM fact_rows) AS songplays_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM staged_events WHERE userid IS NULL) AS null_user_events
