-- Reference result of the kmeans_initial_centres job, for DuckDB over the stored tables.
WITH centres AS (
  SELECT DISTINCT ON (segment, cluster_id) segment, cluster_id, centre FROM start_centres
),
widths AS (SELECT segment, max(len(centre)) AS width FROM centres GROUP BY segment),
valid AS (
  SELECT p.* FROM feature_points p JOIN widths w ON p.segment = w.segment
  WHERE p.features IS NOT NULL AND len(p.features) = w.width
    AND list_bool_and(list_transform(p.features, lambda x: x IS NOT NULL AND isfinite(x)))
),
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY observed_at DESC, segment DESC, features DESC, source DESC) AS rn
  FROM valid WHERE segment = 'bearing_vibration') WHERE rn = 1)
SELECT CAST(r - 1 AS INTEGER) AS cluster_id, point_id, centre FROM (
  SELECT point_id, features AS centre, row_number() OVER (ORDER BY CAST(('0x' || substr(md5(concat_ws(':', 42, 'init', point_id)), 1, 13)) AS BIGINT), point_id) AS r FROM cur)
WHERE r <= 3
