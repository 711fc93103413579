-- Reference result of the sample_fraction_with_replacement job, for DuckDB over the stored tables.
WITH pop AS (SELECT point_id, row_number() OVER (ORDER BY point_id) - 1 AS pos FROM (SELECT DISTINCT point_id FROM feature_points)),
n AS (SELECT count(*) AS n FROM pop),
draws AS (SELECT d AS draw, CAST(('0x' || substr(md5(concat_ws(':', 42, 'draw', d)), 1, 13)) AS BIGINT) % n AS pos FROM n, (SELECT unnest(range(CAST((SELECT floor(0.25 * n + 0.5) FROM n) AS BIGINT))) AS d))
SELECT draw, point_id FROM draws JOIN pop USING (pos)
