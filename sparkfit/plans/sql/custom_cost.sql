-- Reference result of the custom_cost job, for DuckDB over the stored tables.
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
r AS (SELECT (3.08375 + features[1] * 1.06766 + features[2] * -9.23958 + features[3] * -6.47821) - target AS e FROM clean WHERE dataset = 'grid_load_hourly')
SELECT 'grid_load_hourly' AS dataset, CAST(500000 AS BIGINT) AS model_id, count(*) AS n,
  avg(CASE WHEN abs(e) <= 1.0 THEN 0.5 * e * e ELSE 1.0 * (abs(e) - 0.5) END) AS cost FROM r
