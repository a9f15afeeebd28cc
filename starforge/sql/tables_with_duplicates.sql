-- tables_with_duplicates: reference result over the delivery tables.
SELECT CAST(
    (SELECT count(*) > 0 FROM (SELECT songplay_id FROM songplays GROUP BY 1 HAVING count(*) > 1))::INT
  + (SELECT count(*) > 0 FROM (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1))::INT
  + (SELECT count(*) > 0 FROM (SELECT song_id FROM songs GROUP BY 1 HAVING count(*) > 1))::INT
  + (SELECT count(*) > 0 FROM (SELECT artist_id FROM artists GROUP BY 1 HAVING count(*) > 1))::INT
  + (SELECT count(*) > 0 FROM (SELECT start_time FROM time_dim GROUP BY 1 HAVING count(*) > 1))::INT
  AS BIGINT) AS n_tables
