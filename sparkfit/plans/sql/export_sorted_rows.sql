-- Reference result of the export_sorted_rows job, for DuckDB over the stored tables.
SELECT row_number() OVER (ORDER BY dataset NULLS FIRST, ingested_at NULLS FIRST, example_id NULLS FIRST, batch_id NULLS FIRST, target NULLS FIRST) - 1 AS pos,
  example_id, dataset, ingested_at, batch_id, target
FROM examples
