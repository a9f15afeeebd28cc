-- insert_select: reference result over the delivery tables.
SELECT * FROM users UNION ALL SELECT * FROM users
