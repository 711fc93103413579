-- Reference result of the minibatch_rows_per_block job, for DuckDB over the stored tables.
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
blk AS (SELECT ds.*, idx % n_blocks AS block_id, idx // n_blocks AS pos, n_rows, n_blocks FROM ds, shape),
sized AS (SELECT blk.*, CASE WHEN block_id < n_rows - (n_rows // n_blocks) * n_blocks THEN n_rows // n_blocks + 1 ELSE n_rows // n_blocks END AS bsize FROM blk),
classes AS (SELECT DISTINCT bsize FROM sized),
cand AS (SELECT bsize, p AS pos, CAST(('0x' || substr(md5(concat_ws(':', 42, 'row', p)), 1, 13)) AS BIGINT) AS h FROM (SELECT bsize, unnest(range(bsize)) AS p FROM classes)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bsize ORDER BY h, pos) AS r FROM cand),
chosen AS (SELECT bsize, pos FROM ranked, shape WHERE r <= greatest(1, floor(0.5 / n_blocks * bsize + 0.5)))
SELECT example_id, block_id, s.pos FROM sized s JOIN chosen c ON s.bsize = c.bsize AND s.pos = c.pos
