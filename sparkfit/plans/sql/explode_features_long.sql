-- Reference result of the explode_features_long job, for DuckDB over the stored tables.
SELECT example_id, ingested_at, CAST(i AS INTEGER) AS position, features[i + 1] AS value
FROM (SELECT example_id, ingested_at, features, unnest(range(len(features))) AS i FROM examples WHERE features IS NOT NULL)
