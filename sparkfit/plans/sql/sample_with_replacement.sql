-- Reference result of the sample_with_replacement job, for DuckDB over the stored tables.
WITH pop AS (SELECT example_id, row_number() OVER (ORDER BY example_id) - 1 AS pos FROM (SELECT DISTINCT example_id FROM examples)),
n AS (SELECT count(*) AS n FROM pop),
draws AS (SELECT d AS draw, CAST(('0x' || substr(md5(concat_ws(':', 42, 'draw', d)), 1, 13)) AS BIGINT) % n AS pos FROM (SELECT unnest(range(100)) AS d), n)
SELECT draw, example_id FROM draws JOIN pop USING (pos)
