-- Reference result of the feature_summary job, for DuckDB over the stored tables.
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
  FROM (SELECT *, unnest(range(len(features))) AS i FROM clean))
SELECT dataset, CAST(position AS INTEGER) AS position, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
  min(value) AS min, max(value) AS max
FROM long GROUP BY dataset, position
