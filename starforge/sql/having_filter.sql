-- having_filter: reference result over the delivery tables.
SELECT user_id, CAST(count(*) AS BIGINT) AS cnt FROM users GROUP BY user_id HAVING count(*) > 1
