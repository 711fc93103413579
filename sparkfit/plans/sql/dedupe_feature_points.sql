-- Reference result of the dedupe_feature_points job, for DuckDB over the stored tables.
SELECT point_id, segment, features, observed_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY observed_at DESC, segment DESC, features DESC, source DESC) AS rn
  FROM feature_points) WHERE rn = 1
