-- plays_by_level: reference result over the delivery tables.
SELECT level, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners FROM songplays GROUP BY level
