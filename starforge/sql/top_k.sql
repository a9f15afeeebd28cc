-- top_k: reference result over the delivery tables.
SELECT artist_id, CAST(count(*) AS BIGINT) AS cnt FROM artists GROUP BY artist_id HAVING count(*) > 1
ORDER BY cnt DESC, artist_id ASC NULLS FIRST LIMIT 5
