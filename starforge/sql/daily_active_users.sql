-- daily_active_users: reference result over the delivery tables.
SELECT CAST(start_time AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS plays FROM songplays GROUP BY 1
