-- Reference result of the add_intercept_examples job, for DuckDB over the stored tables.
SELECT example_id, target, list_concat([CAST(1.0 AS DOUBLE)], features) AS features
FROM examples WHERE target IS NOT NULL AND features IS NOT NULL
