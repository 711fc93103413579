-- Reference result of the exact_fraction_sample job, for DuckDB over the stored tables.
WITH pop AS (SELECT DISTINCT point_id FROM feature_points),
ranked AS (SELECT point_id, row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(':', 42, 'sample', point_id)), 1, 13)) AS BIGINT), point_id) AS r FROM pop)
SELECT point_id FROM ranked WHERE r <= (SELECT floor(0.25 * count(*) + 0.5) FROM pop)
