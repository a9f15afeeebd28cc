-- song_year_distribution: reference result over the delivery tables.
SELECT year, CAST(count(DISTINCT song_id) AS BIGINT) AS n_songs FROM songs GROUP BY year
