-- rerun_etl_append: reference result over the delivery tables.
SELECT table_name, 2 * row_count AS row_count FROM row_counts
