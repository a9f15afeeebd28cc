, unmatched AS (
    SELECT song, artist, length, count(*) AS plays FROM staged_events e
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM staged_songs s WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
    GROUP BY ALL
),
near AS (
    SELECT u.*, s.song_id, CAST(abs(s.duration - u.length) AS BIGINT) AS seconds_off,
        row_number() OVER (PARTITION BY u.song, u.artist, u.length ORDER BY abs(s.duration - u.length), s.song_id) AS place
    FROM unmatched u LEFT JOIN staged_songs s
      ON lower(trim(s.title)) = lower(trim(u.song)) AND lower(trim(s.artist_name)) = lower(trim(u.artist))
     AND abs(s.duration - u.length) <= 3 AND s.song_id IS NOT NULL
)
SELECT song, artist, length, plays, song_id, seconds_off FROM near WHERE place = 1
