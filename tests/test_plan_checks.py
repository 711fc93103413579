"""Physical plans: built-in jobs stay on the JVM and push work into the scans."""

import pytest

from sparkfit.plans import batches, clustering, examples, regression


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("make", [
    lambda s, b: examples.clean(s, b),
    lambda s, b: examples.feature_summary(s, b),
    lambda s, b: regression.model_cost_by_dataset(s, b),
    lambda s, b: clustering.assign_nearest_centre(s, b),
    lambda s, b: batches.pack_blocks(s, b),
])
def test_no_python_in_built_in_jobs(spark, base, make):
    text = plan_text(make(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_filters_and_columns_reach_the_scan(spark, base):
    text = plan_text(examples.first_row_or_none(spark, base))
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,grid_load_hourly)]" in text
    assert "ReadSchema: struct<example_id:bigint,dataset:string,ingested_at:timestamp,batch_id:bigint,target:double>" in text
    text = plan_text(clustering.assign_nearest_centre(spark, base))
    assert "EqualTo(segment,bearing_vibration)" in text


def test_gap_free_indexes_use_offsets_not_a_global_row_number(spark, base):
    for df in (examples.sort_examples_by_target(spark, base), batches.holdout_split(spark, base),
               batches.pack_blocks(spark, base)):
        assert "row_number" not in plan_text(df)


def test_hot_keys_are_combined_map_side(spark, base):
    from sparkfit.operators.cleaning import latest_versions

    ex = spark.read.parquet(f"{base}/examples.parquet")
    text = plan_text(latest_versions(ex))
    assert "partial_max" in text
    assert text.index("partial_max") > text.index("Exchange hashpartitioning(example_id")
