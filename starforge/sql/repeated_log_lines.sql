-- repeated_log_lines: reference result over the delivery tables.
SELECT t AS line, CAST(count(*) AS BIGINT) AS copies FROM event_lines GROUP BY t HAVING count(*) >= 2
