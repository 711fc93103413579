-- Reference result of the index_rows job, for DuckDB over the stored tables.
SELECT row_number() OVER (ORDER BY point_id, observed_at, source) - 1 AS idx, point_id, observed_at, segment
FROM feature_points
