-- Reference result of the final_model_from_checkpoints job, for DuckDB over the stored tables.
WITH dedup AS (SELECT DISTINCT * FROM run_checkpoints),
good AS (
  SELECT run_id, entry, arg_max(struct_pack(batch_cost := batch_cost, weights := weights, recorded_step := recorded_step), written_at) AS v
  FROM dedup WHERE weights IS NOT NULL GROUP BY run_id, entry
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY entry) - 1 AS rn FROM good),
prefix AS (SELECT * FROM numbered WHERE entry = rn),
last AS (SELECT run_id, max(entry) AS last_entry FROM prefix GROUP BY run_id),
top AS (SELECT run_id, max(entry) AS max_entry FROM dedup GROUP BY run_id)
SELECT p.run_id, CAST(l.last_entry AS INTEGER) AS last_entry, p.v.weights AS weights, p.v.batch_cost AS batch_cost,
  t.max_entry > l.last_entry AS torn
FROM prefix p JOIN last l ON p.run_id = l.run_id AND p.entry = l.last_entry JOIN top t ON p.run_id = t.run_id
