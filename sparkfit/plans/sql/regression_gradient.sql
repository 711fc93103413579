-- Reference result of the regression_gradient job, for DuckDB over the stored tables.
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
r AS (SELECT features, (1.0 + features[1] * 0.5 + features[2] * -0.25 + features[3] * 0.125) - target AS e FROM clean WHERE dataset = 'grid_load_hourly')
SELECT CAST(position AS INTEGER) AS position, gradient, n FROM (SELECT 0 AS position, sum(e * 1.0) AS gradient, count(*) AS n FROM r UNION ALL SELECT 1 AS position, sum(e * features[1]) AS gradient, count(*) AS n FROM r UNION ALL SELECT 2 AS position, sum(e * features[2]) AS gradient, count(*) AS n FROM r UNION ALL SELECT 3 AS position, sum(e * features[3]) AS gradient, count(*) AS n FROM r)
