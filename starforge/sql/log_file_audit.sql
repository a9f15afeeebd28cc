-- log_file_audit: reference result over the delivery tables.
SELECT file_path,
    CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(*) FILTER (WHERE t = '') AS BIGINT) AS n_blank,
    CAST(count(*) FILTER (WHERE t <> '') AS BIGINT) AS n_events,
    min(ts) AS min_ts,
    max(ts) AS max_ts,
    CAST(count(*) FILTER (WHERE CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) < folder_day) AS BIGINT) AS late_events
FROM (
    SELECT file_path, t,
        CASE WHEN t <> '' THEN CAST(NULLIF(json_extract_string(CASE WHEN t <> '' THEN t ELSE '{}' END, '$.ts'), '') AS BIGINT) END AS ts,
        make_date(CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/', 1) AS INTEGER),
                  CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/', 2) AS INTEGER),
                  CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/', 3) AS INTEGER)) AS folder_day
    FROM log_text
)
GROUP BY file_path
