-- Reference result of the count_examples_by_dataset job, for DuckDB over the stored tables.
SELECT dataset, count(*) AS deliveries, count(DISTINCT example_id) AS distinct_examples
FROM examples GROUP BY dataset
