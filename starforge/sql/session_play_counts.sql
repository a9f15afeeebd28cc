-- session_play_counts: reference result over the delivery tables.
SELECT user_id, session_id, CAST(count(*) AS BIGINT) AS plays, min(start_time) AS first_play,
    max(start_time) AS last_play FROM songplays GROUP BY user_id, session_id
