-- Reference result of the block_statistics job, for DuckDB over the stored tables.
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
ds AS (SELECT *, row_number() OVER (ORDER BY example_id) - 1 AS idx FROM clean WHERE dataset = 'grid_load_hourly'),
shape AS (SELECT count(*) AS n_rows, greatest(1, count(*) // 10) AS n_blocks FROM ds),
blk AS (SELECT ds.*, idx % n_blocks AS block_id, idx // n_blocks AS pos, n_rows, n_blocks FROM ds, shape)
SELECT block_id, count(*) AS rows, sum(target) AS target_sum, avg(target) AS target_mean FROM blk GROUP BY block_id
