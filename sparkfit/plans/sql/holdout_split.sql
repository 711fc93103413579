-- Reference result of the holdout_split job, for DuckDB over the stored tables.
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
ranked AS (SELECT example_id, dataset,
  row_number() OVER (PARTITION BY dataset ORDER BY CAST(('0x' || substr(md5(concat_ws(':', 42, 'split', example_id)), 1, 13)) AS BIGINT), example_id) - 1 AS r,
  count(*) OVER (PARTITION BY dataset) AS n FROM clean)
SELECT example_id, dataset, CASE WHEN r < floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS side FROM ranked
