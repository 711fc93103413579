-- Reference result of the group_examples_by_dataset job, for DuckDB over the stored tables.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY example_id
      ORDER BY ingested_at DESC, batch_id DESC, dataset DESC, event_time DESC, target DESC, features DESC, origin DESC) AS rn
    FROM examples) WHERE rn = 1
)
SELECT dataset, count(*) AS size, list({'example_id': example_id, 'target': target} ORDER BY example_id, target) AS members
FROM cur GROUP BY dataset
