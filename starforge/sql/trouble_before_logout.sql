, past AS (SELECT DISTINCT userid, sessionid, ts, page, level, song_id FROM past_events WHERE userid IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY userid, sessionid ORDER BY ts, page) AS place FROM past),
logouts AS (
    SELECT l.userid, l.sessionid, l.ts AS logout_ts, l.place, coalesce(max(r.place), 0) AS since
    FROM placed l LEFT JOIN placed r ON r.userid = l.userid AND r.sessionid IS NOT DISTINCT FROM l.sessionid
     AND r.place < l.place AND r.page IN ('Logout', 'Thumbs Up', 'Add to Playlist')
    WHERE l.page = 'Logout' GROUP BY ALL
)
SELECT l.userid, l.sessionid, l.logout_ts, min(t.ts) AS trouble_ts, count(*) AS troubles
FROM logouts l JOIN placed t ON t.userid = l.userid AND t.sessionid IS NOT DISTINCT FROM l.sessionid
 AND t.place > l.since AND t.place < l.place AND t.page IN ('Roll Advert', 'Thumbs Down', 'Help', 'Error')
GROUP BY l.userid, l.sessionid, l.logout_ts, l.place
