-- Reference result of the minibatch_schedule job, for DuckDB over the stored tables.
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
steps AS (SELECT unnest(range(1, 6)) AS t),
sized AS (SELECT blk.*, CASE WHEN block_id < n_rows - (n_rows // n_blocks) * n_blocks THEN n_rows // n_blocks + 1 ELSE n_rows // n_blocks END AS bsize FROM blk),
draws AS (
  SELECT t, CAST(('0x' || substr(md5(concat_ws(':', 123 + t, 'shift', n_blocks)), 1, 13)) AS BIGINT) % n_blocks AS shift,
    list_filter(range(least_stride, least_stride + 1000), lambda k: gcd(k, n_blocks) = 1)[1] AS stride
  FROM (SELECT t, n_blocks, 1 + CAST(('0x' || substr(md5(concat_ws(':', 123 + t, 'stride', n_blocks)), 1, 13)) AS BIGINT) % n_blocks AS least_stride FROM steps, shape)
),
classes AS (SELECT DISTINCT bsize FROM sized),
rcand AS (SELECT t, bsize, p AS pos, CAST(('0x' || substr(md5(concat_ws(':', 123 + t, 'row', p)), 1, 13)) AS BIGINT) AS h FROM (SELECT bsize, unnest(range(bsize)) AS p FROM classes), steps),
rranked AS (SELECT *, row_number() OVER (PARTITION BY t, bsize ORDER BY h, pos) AS r FROM rcand),
rchosen AS (SELECT t, bsize, pos FROM rranked, shape WHERE r <= greatest(1, floor(0.1 * bsize + 0.5)) AND n_blocks < ceil(1 / 0.1))
SELECT CAST(t AS INTEGER) AS step, example_id, block_id FROM blk, draws
WHERE (stride * block_id + shift) % n_blocks < floor(0.1 * n_blocks + 0.5) AND n_blocks >= ceil(1 / 0.1)
UNION ALL
SELECT CAST(c.t AS INTEGER) AS step, example_id, s.block_id FROM sized s JOIN rchosen c ON s.bsize = c.bsize AND s.pos = c.pos
