-- Reference result of the load_keyed_dataset job, for DuckDB over the stored tables.
SELECT point_id, segment, features FROM feature_points
