, delivered AS (
    SELECT e.*, make_date(CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/', 1) AS INTEGER),
        CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/', 2) AS INTEGER),
        CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/', 3) AS INTEGER)) AS delivery_day
    FROM staged_event_files e
),
archive AS (SELECT * EXCLUDE (file_path, delivery_day), min(delivery_day) AS delivered_on FROM delivered GROUP BY ALL),
dated AS (SELECT *, CAST(make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS DATE) AS event_day FROM archive)
SELECT event_day, count(*) AS events, count(*) FILTER (delivered_on > event_day) AS late, max(delivered_on) AS complete_on
FROM dated GROUP BY event_day
