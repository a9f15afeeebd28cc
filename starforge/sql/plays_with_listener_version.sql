, ordered AS (
    SELECT userid, ts, firstName, lastName, gender, level,
        row_number() OVER w AS place,
        lag({'f': firstName, 'l': lastName, 'g': gender, 'v': level}) OVER w AS before,
        {'f': firstName, 'l': lastName, 'g': gender, 'v': level} AS now
    FROM staged_events WHERE userid IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY userid ORDER BY ts, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST, level NULLS FIRST)
),
versions AS (
    SELECT *, make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time
    FROM ordered WHERE place = 1 OR now IS DISTINCT FROM before
),
history AS (
    SELECT userid AS user_id, CAST(row_number() OVER w AS INTEGER) AS version, firstName AS first_name, lastName AS last_name,
        gender, level, start_time AS valid_from, lead(start_time) OVER w AS valid_to
    FROM versions WINDOW w AS (PARTITION BY userid ORDER BY place)
)
SELECT p.* EXCLUDE (songplay_id), h.version, h.first_name, h.last_name, h.gender, h.level AS level_then
FROM songplays p LEFT JOIN history h
  ON CAST(h.user_id AS VARCHAR) = p.user_id AND h.valid_from <= p.start_time
QUALIFY row_number() OVER (PARTITION BY p.songplay_id ORDER BY h.version DESC) = 1
