-- Reference result of the first_row_or_none job, for DuckDB over the stored tables.
SELECT example_id, ingested_at, target FROM examples WHERE dataset = 'grid_load_hourly'
ORDER BY ingested_at, example_id, batch_id LIMIT 1
