-- assignment_cast: reference result over the delivery tables.
SELECT DISTINCT userid, CAST(userid AS VARCHAR) AS user_id FROM staged_events WHERE userid IS NOT NULL
