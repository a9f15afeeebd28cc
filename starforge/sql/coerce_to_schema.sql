-- coerce_to_schema: reference result over the delivery tables.
SELECT file_path, line_no,
    CAST(NULLIF(json_extract_string(t, '$.userId'), '') AS INTEGER) AS userid,
    CAST(NULLIF(json_extract_string(t, '$.sessionId'), '') AS INTEGER) AS sessionid,
    CAST(NULLIF(json_extract_string(t, '$.itemInSession'), '') AS INTEGER) AS itemInSession,
    CAST(NULLIF(json_extract_string(t, '$.status'), '') AS INTEGER) AS status,
    CAST(NULLIF(json_extract_string(t, '$.ts'), '') AS BIGINT) AS ts,
    CAST(trunc(CAST(NULLIF(json_extract_string(t, '$.length'), '') AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS length,
    CAST(trunc(CAST(NULLIF(json_extract_string(t, '$.registration'), '') AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS registration
FROM event_lines
