-- Reference result of the quarantine_bad_examples job, for DuckDB over the stored tables.
SELECT example_id, ingested_at, batch_id, reason FROM (
  SELECT e.example_id, e.ingested_at, e.batch_id,
    CASE WHEN s.n_features IS NULL THEN 'unknown_dataset'
         WHEN e.target IS NULL THEN 'null_target'
         WHEN NOT isfinite(e.target) THEN 'bad_target'
         WHEN e.features IS NULL THEN 'null_features'
         WHEN len(e.features) <> s.n_features THEN 'bad_width'
         WHEN list_bool_or(list_transform(e.features, lambda x: x IS NULL)) THEN 'null_element'
         WHEN list_bool_or(list_transform(e.features, lambda x: NOT isfinite(x))) THEN 'bad_element'
    END AS reason
  FROM examples e LEFT JOIN dataset_specs s ON e.dataset = s.dataset
) WHERE reason IS NOT NULL
