-- Reference result of the generate_linear_data job, for DuckDB over the stored tables.
SELECT example_id, 3.0 + 10.0 * ((CAST(('0x' || substr(md5(concat_ws(':', 42, 'x0', example_id)), 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0) + ((CAST(('0x' || substr(md5(concat_ws(':', 42, 'noise', example_id)), 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0) / 100.0 AS target,
  [((CAST(('0x' || substr(md5(concat_ws(':', 42, 'x0', example_id)), 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0)] AS features
FROM (SELECT DISTINCT example_id FROM examples)
