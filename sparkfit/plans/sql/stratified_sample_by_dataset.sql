-- Reference result of the stratified_sample_by_dataset job, for DuckDB over the stored tables.
WITH pop AS (SELECT DISTINCT dataset, example_id FROM examples),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY CAST(('0x' || substr(md5(concat_ws(':', 42, 'sample', example_id)), 1, 13)) AS BIGINT), example_id) AS r FROM pop)
SELECT dataset, example_id FROM ranked WHERE r <= 10
