-- Reference result of the dataset_width_audit job, for DuckDB over the stored tables.
WITH t AS (
  SELECT e.dataset, s.n_features AS nf, e.features FROM examples e LEFT JOIN dataset_specs s ON e.dataset = s.dataset
),
known AS (
  SELECT s.dataset, s.n_features,
    count(t.dataset) AS deliveries,
    count(t.dataset) FILTER (WHERE t.features IS NULL) AS null_features,
    count(t.dataset) FILTER (WHERE t.features IS NOT NULL AND len(t.features) <> s.n_features) AS wrong_width,
    count(t.dataset) FILTER (WHERE t.features IS NOT NULL AND len(t.features) = s.n_features) AS right_width
  FROM dataset_specs s LEFT JOIN t ON t.dataset = s.dataset
  GROUP BY s.dataset, s.n_features
),
unknown AS (
  SELECT CAST(NULL AS VARCHAR) AS dataset, CAST(NULL AS INTEGER) AS n_features, count(*) AS deliveries,
    count(*) FILTER (WHERE features IS NULL) AS null_features,
    count(*) FILTER (WHERE features IS NOT NULL) AS wrong_width, CAST(0 AS BIGINT) AS right_width
  FROM t WHERE nf IS NULL HAVING count(*) > 0
)
SELECT * FROM known UNION ALL SELECT * FROM unknown
