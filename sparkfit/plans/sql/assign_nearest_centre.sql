-- Reference result of the assign_nearest_centre job, for DuckDB over the stored tables.
WITH centres AS (
  SELECT DISTINCT ON (segment, cluster_id) segment, cluster_id, centre FROM start_centres
),
widths AS (SELECT segment, max(len(centre)) AS width FROM centres GROUP BY segment),
valid0 AS (
  SELECT p.*, row_number() OVER () AS rowid_ FROM feature_points p JOIN widths w ON p.segment = w.segment
  WHERE p.features IS NOT NULL AND len(p.features) = w.width
    AND list_bool_and(list_transform(p.features, lambda x: x IS NOT NULL AND isfinite(x)))
),
valid AS (SELECT * FROM valid0 WHERE segment = 'bearing_vibration'),
dists AS (
  SELECT v.*, c.cluster_id,
    list_sum(list_transform(range(len(v.features)), lambda i: (v.features[i + 1] - c.centre[i + 1]) * (v.features[i + 1] - c.centre[i + 1]))) AS sq
  FROM valid v JOIN centres c ON v.segment = c.segment
),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rowid_ ORDER BY sq, cluster_id) AS rn FROM dists) WHERE rn = 1
)
SELECT point_id, observed_at, CAST(cluster_id AS INTEGER) AS cluster_id, sqrt(sq) AS distance FROM nearest
