-- user_play_counts: reference result over the delivery tables.
SELECT user_id, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT song_id) AS BIGINT) AS songs FROM songplays GROUP BY user_id
