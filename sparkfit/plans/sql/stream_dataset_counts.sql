-- Reference result of the stream_dataset_counts job, for DuckDB over the stored tables.
WITH t AS (
  SELECT dataset, DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000.0) AS INTEGER) AS event_day, example_id
  FROM examples WHERE event_time IS NOT NULL AND epoch_us(ingested_at) - epoch_us(event_time) <= 86400000000
)
SELECT dataset, event_day, count(*) AS deliveries, count(DISTINCT example_id) AS distinct_examples FROM t GROUP BY ALL
