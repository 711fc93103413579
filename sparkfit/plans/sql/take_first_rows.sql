-- Reference result of the take_first_rows job, for DuckDB over the stored tables.
SELECT row_number() OVER (ORDER BY observed_at, point_id, source) AS rank, point_id, observed_at, segment
FROM feature_points ORDER BY observed_at, point_id, source LIMIT 10
