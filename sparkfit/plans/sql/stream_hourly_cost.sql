-- Reference result of the stream_hourly_cost job, for DuckDB over the stored tables.
WITH models AS (
  SELECT m.model_id, m.dataset, m.weights, m.trained_at,
    coalesce(s.n_features IS NOT NULL AND len(m.weights) = s.n_features + 1
      AND list_bool_and(list_transform(m.weights, lambda w: w IS NOT NULL AND isfinite(w))), false) AS valid
  FROM model_weights m LEFT JOIN dataset_specs s ON m.dataset = s.dataset
),
cur_model AS (SELECT dataset, arg_max(struct_pack(model_id := model_id, weights := weights), struct_pack(t := trained_at, id := model_id)) AS m
  FROM models WHERE valid GROUP BY dataset),
rows AS (
  SELECT e.* FROM examples e JOIN dataset_specs s ON e.dataset = s.dataset
  WHERE isfinite(e.target) AND e.features IS NOT NULL AND len(e.features) = s.n_features
    AND list_bool_and(list_transform(e.features, lambda x: x IS NOT NULL AND isfinite(x)))
),
scored AS (
  SELECT r.*, c.m.model_id AS model_id,
    c.m.weights[1] + list_sum(list_transform(range(len(r.features)), lambda i: r.features[i + 1] * c.m.weights[i + 2])) AS prediction
  FROM rows r JOIN cur_model c ON r.dataset = c.dataset
),
on_time AS (SELECT *, make_timestamp(CAST(floor(epoch_us(event_time) / 3600000000.0) * 3600000000 AS BIGINT)) AS hour
  FROM scored WHERE event_time IS NOT NULL AND epoch_us(ingested_at) - epoch_us(event_time) <= 86400000000)
SELECT dataset, hour AS window_start, count(*) AS n, sum(power(prediction - target, 2)) / (2.0 * count(*)) AS cost
FROM on_time GROUP BY dataset, hour
