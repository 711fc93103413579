-- Reference result of the model_cost_by_dataset job, for DuckDB over the stored tables.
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
models AS (
  SELECT m.model_id, m.dataset, m.weights, m.trained_at,
    coalesce(s.n_features IS NOT NULL AND len(m.weights) = s.n_features + 1
      AND list_bool_and(list_transform(m.weights, lambda w: w IS NOT NULL AND isfinite(w))), false) AS valid
  FROM model_weights m LEFT JOIN dataset_specs s ON m.dataset = s.dataset
),
scored AS (
  SELECT m.model_id, c.example_id, c.target,
    m.weights[1] + list_sum(list_transform(range(len(c.features)), lambda i: c.features[i + 1] * m.weights[i + 2])) - c.target AS residual
  FROM clean c JOIN models m ON m.dataset = c.dataset AND m.valid
),
costs AS (SELECT model_id, count(*) AS n_rows, sum(residual * residual) AS sse FROM scored GROUP BY model_id),
out AS (
  SELECT m.model_id, m.dataset, m.valid,
    CAST(CASE WHEN m.valid THEN coalesce(c.n_rows, 0) ELSE 0 END AS BIGINT) AS n,
    CASE WHEN m.valid AND c.n_rows > 0 THEN c.sse / (2.0 * c.n_rows) END AS cost
  FROM models m LEFT JOIN costs c ON m.model_id = c.model_id
)
SELECT *, CASE WHEN valid THEN CAST(row_number() OVER (PARTITION BY dataset, valid ORDER BY cost ASC NULLS LAST, model_id) AS INTEGER) END AS rank
FROM out
