-- users_with_level_change: reference result over the delivery tables.
SELECT user_id FROM users GROUP BY user_id
HAVING count(*) FILTER (WHERE level = 'free') > 0 AND count(*) FILTER (WHERE level = 'paid') > 0
