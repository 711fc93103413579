-- Reference result of the sample_exact_count job, for DuckDB over the stored tables.
WITH pop AS (SELECT DISTINCT example_id FROM examples),
ranked AS (SELECT example_id, row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(':', 42, 'sample', example_id)), 1, 13)) AS BIGINT), example_id) - 1 AS draw FROM pop)
SELECT draw, example_id FROM ranked WHERE draw < 100
