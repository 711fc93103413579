-- Reference result of the standardize_features job, for DuckDB over the stored tables.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY example_id
      ORDER BY ingested_at DESC, batch_id DESC, dataset DESC, event_time DESC, target DESC, features DESC, origin DESC) AS rn
    FROM examples) WHERE rn = 1
),
clean AS (
  SELECT c.*, s.n_features FROM cur c JOIN dataset_specs s ON c.dataset = s.dataset
  WHERE isfinite(c.target) AND c.features IS NOT NULL AND len(c.features) = s.n_features
    AND list_bool_and(list_transform(c.features, lambda x: x IS NOT NULL AND isfinite(x)))
),
long AS (SELECT dataset, example_id, i AS position, features[i + 1] AS value
  FROM (SELECT *, unnest(range(len(features))) AS i FROM clean)),
scales AS (SELECT dataset, position, avg(value) AS mean, stddev_pop(value) AS sd FROM long GROUP BY dataset, position)
SELECT l.example_id, l.dataset, c.target,
  list(CASE WHEN s.sd = 0 THEN 0.0 ELSE (l.value - s.mean) / s.sd END ORDER BY l.position) AS scaled
FROM long l JOIN scales s ON l.dataset = s.dataset AND l.position = s.position
JOIN clean c ON c.example_id = l.example_id
GROUP BY l.example_id, l.dataset, c.target
