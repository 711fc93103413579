-- Reference result of the distance_to_vector job, for DuckDB over the stored tables.
SELECT point_id, observed_at,
  sqrt((features[1] - 1.0) * (features[1] - 1.0) + (features[2] - -1.0) * (features[2] - -1.0) + (features[3] - 0.5) * (features[3] - 0.5)) AS distance
FROM feature_points
WHERE segment = 'bearing_vibration' AND features IS NOT NULL AND len(features) = 3
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
