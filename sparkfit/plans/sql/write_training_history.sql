-- Reference result of the write_training_history job, for DuckDB over the stored tables.
WITH dedup AS (SELECT DISTINCT * FROM run_checkpoints),
latest AS (
  SELECT run_id, entry, arg_max(struct_pack(batch_cost := batch_cost, weights := weights, recorded_step := recorded_step),
    struct_pack(w := written_at, ok := weights IS NOT NULL, c := batch_cost)) AS v
  FROM dedup GROUP BY run_id, entry
)
SELECT run_id, CAST(entry AS INTEGER) AS entry, CAST(i AS INTEGER) AS feature, v.weights[i + 1] AS weight,
  v.recorded_step[i + 1] AS recorded_step, v.batch_cost AS batch_cost
FROM (SELECT *, unnest(range(len(v.weights))) AS i FROM latest WHERE v.weights IS NOT NULL)
