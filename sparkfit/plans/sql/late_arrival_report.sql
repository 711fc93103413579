-- Reference result of the late_arrival_report job, for DuckDB over the stored tables.
WITH t AS (
  SELECT dataset, DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000.0) AS INTEGER) AS event_day,
    epoch_us(ingested_at) - epoch_us(event_time) AS lag_us
  FROM examples WHERE event_time IS NOT NULL
)
SELECT dataset, event_day, count(*) AS rows, count(*) FILTER (WHERE lag_us > 86400000000) AS late_rows,
  CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds,
  (count(*) FILTER (WHERE lag_us > 86400000000)) / count(*) AS late_share
FROM t GROUP BY dataset, event_day
