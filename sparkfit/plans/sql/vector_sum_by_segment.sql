-- Reference result of the vector_sum_by_segment job, for DuckDB over the stored tables.
WITH centres AS (
  SELECT DISTINCT ON (segment, cluster_id) segment, cluster_id, centre FROM start_centres
),
widths AS (SELECT segment, max(len(centre)) AS width FROM centres GROUP BY segment),
valid AS (
  SELECT p.* FROM feature_points p JOIN widths w ON p.segment = w.segment
  WHERE p.features IS NOT NULL AND len(p.features) = w.width
    AND list_bool_and(list_transform(p.features, lambda x: x IS NOT NULL AND isfinite(x)))
),
long AS (SELECT segment, i AS position, features[i + 1] AS v FROM (SELECT *, unnest(range(len(features))) AS i FROM valid)),
sums AS (SELECT segment, position, sum(v) AS t FROM long GROUP BY ALL)
SELECT segment, (SELECT count(*) FROM valid v WHERE v.segment = sums.segment) AS points, list(t ORDER BY position) AS total
FROM sums GROUP BY segment
