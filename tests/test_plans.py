"""Laws of the jobs whose exact output is open: sizes, brute-force checks and reruns."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.operators.regression import Stats
from sparkfit.plans import batches, clustering, csv_points, dataset_ops, examples, regression, training


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_least_squares_matches_numpy(spark, base):
    fits = {r["dataset"]: r for r in regression.least_squares_by_dataset(spark, base).collect()}
    rows = examples.clean(spark, base).select("dataset", "target", "features").collect()
    for ds in ("tide_wear", "grid_load_hourly", "pump_demand"):
        sub = [r for r in rows if r["dataset"] == ds]
        x = np.column_stack([np.ones(len(sub)), np.array([r["features"] for r in sub])])
        y = np.array([r["target"] for r in sub])
        w = np.linalg.lstsq(x, y, rcond=None)[0]
        assert fits[ds]["n"] == len(sub)
        assert fits[ds]["weights"] == pytest.approx(list(w), rel=1e-6, abs=1e-6)
        assert fits[ds]["cost"] == pytest.approx(float(np.sum((x @ w - y) ** 2) / (2 * len(sub))), rel=1e-6)


def test_listed_examples_equal_grouped_ones(spark, base):
    grouped = examples.group_examples_by_dataset(spark, base).collect()
    wanted = [repr((g["dataset"], i, *m)) for g in grouped for i, m in enumerate(g["members"])]  # NaN equals NaN as text
    listed = [repr(tuple(r)) for r in examples.list_examples_by_dataset(spark, base).collect()]
    assert sorted(listed) == sorted(wanted)


def test_fit_quality_laws(spark, base):
    rows = training.fit_quality_check(spark, base).collect()
    half_variance = half_target_variance(spark, base)
    assert len(rows) == 40
    for r in rows:
        assert r["trained_cost"] >= r["optimal_cost"] * (1 - 1e-9)
        if r["n"] >= 1000:
            assert r["trained_cost"] - r["optimal_cost"] <= 0.05 * half_variance[r["dataset"]]


def half_target_variance(spark, base):
    rows = examples.clean(spark, base).groupBy("dataset").agg((F.var_pop("target") / 2).alias("v")).collect()
    return {r["dataset"]: r["v"] for r in rows}


def test_standardized_models_score_raw_rows(spark, base, scratch):
    models = training.train_standardized_model(spark, base, out=scratch).collect()
    best = {r["dataset"]: r["cost"] for r in regression.least_squares_by_dataset(spark, base).collect()}
    half_variance = half_target_variance(spark, base)
    assert len(models) == 40
    for m in models:
        assert all(math.isfinite(w) for w in m["weights"])
        assert m["cost"] >= best[m["dataset"]] * (1 - 1e-6) - 1e-9
        if m["n"] >= 1000:
            assert m["cost"] - best[m["dataset"]] <= 0.05 * half_variance[m["dataset"]]
    assert spark.read.parquet(f"{scratch}/models").count() == 40


def test_history_summary_by_hand(spark, scratch):
    day = "2026-01-0{}"
    costs = [100.0, 100.0, 50.0, None, 10.05, 10.0]
    rows = [(1, "d", " SGD ", e, c, day.format(1)) for e, c in enumerate(costs)]
    rows += [rows[0], (1, "d", "sgd", 2, 40.0, day.format(2))]  # a copy, and an entry written again
    rows += [(2, "d", "adagrad", e, c, day.format(1)) for e, c in enumerate([3.0, 3.0, float("inf"), float("nan")])]
    rows += [(3, "d", "sgd", 0, None, day.format(1))]
    rows += [(4, "d", "sgd", e, 1e9 if e < 5 else float(e % 2), day.format(1)) for e in range(25)]
    schema = "run_id long, dataset string, optimizer string, entry int, batch_cost double, written_at string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/run_histories.parquet")
    got = {r["run_id"]: r for r in training.training_history_summary(spark, scratch).collect()}
    assert set(got) == {1, 2, 4}
    assert tuple(got[1])[1:6] == ("d", "sgd", 5, 10.0, 3)
    assert got[1]["tail_spread"] == pytest.approx(np.std([100.0, 100.0, 40.0, 10.05, 10.0]))
    assert math.isnan(got[2]["final_cost"]) and got[2]["steps_to_final"] is None and got[2]["tail_spread"] is None
    assert got[4]["steps_to_final"] == 5 and got[4]["tail_spread"] == pytest.approx(0.5)


def test_outlying_points_lie_far_from_their_centre(spark, base):
    rows = clustering.flag_outlying_points(spark, base).collect()
    assert rows and all(r["score"] > 3 and r["distance"] > 0 for r in rows)


def test_adjusted_rand_by_hand(spark):
    rows = [(0, 0, 0, 3), (0, 1, 1, 2), (1, 0, 0, 1), (1, 0, 1, 1), (1, 1, 0, 1), (1, 1, 1, 1), (2, 0, 0, 5), (3, 0, 0, 1)]
    shared = spark.createDataFrame(rows, "k int, a int, b int, n long")
    got = {r["k"]: r["agreement"] for r in clustering.adjusted_rand(shared, ["k"]).collect()}
    assert got == pytest.approx({0: 1.0, 1: -0.5, 2: 1.0, 3: 1.0})


def test_restarts_agree_on_separate_clusters(spark, scratch):
    rows = [("s", [c * 1000 + i * 0.1, 0.0]) for c in range(2) for i in range(30)]
    spark.createDataFrame(rows, "segment string, features array<double>").write.parquet(f"{scratch}/feature_points.parquet")
    spark.createDataFrame([("s", 0, [0.0, 0.0])], "segment string, cluster_id int, centre array<double>") \
        .write.parquet(f"{scratch}/start_centres.parquet")
    got = clustering.cluster_stability(spark, scratch, "s", max_k=3, restarts=3).collect()
    assert len(got) == 6 and all(r["agreement"] <= 1 for r in got)
    assert all(r["agreement"] == pytest.approx(1.0) for r in got if r["k"] == 2)


def test_overflowed_costs_are_infinite():
    stats = Stats({"n": 2, "yy": 1.0, "xy0": 1.0, "xx0_0": 1e300}, 1)
    assert stats.cost(np.array([1e200])) == math.inf
    assert stats.cost(np.array([0.0])) == 0.25


def test_reruns_replace_runs_without_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "run_id long, v string")
    training.replace_runs(rows, scratch)
    table = training.replace_runs(rows.where("run_id = 2"), scratch, runs=[1, 2])
    assert [tuple(r) for r in table.read().select("run_id", "v").collect()] == [(2, "b")]


def test_flat_map_lists_bad_values(spark, base):
    ex = spark.read.parquet(f"{base}/examples.parquet").select("example_id", F.posexplode("features"))
    bad = ex.where("col is null or isnan(col) or abs(col) = double('infinity')").select("example_id", "pos")
    assert sorted(map(tuple, dataset_ops.flat_map_rows_custom(spark, base).collect())) == sorted(map(tuple, bad.collect()))


def test_training_requests_validation(spark, base):
    got = {r["run_id"]: r for r in training.run_training_requests(spark, base).collect()}
    assert len(got) == 30
    assert got[10143]["reason"] == "optimizer"
    assert got[10231]["reason"] == "batch_fraction" or got[10231]["reason"] == "steps"
    assert got[10187]["reason"] == "batch_fraction"
    assert got[10022]["reason"] == "init_weights"
    for r in got.values():
        if r["status"] == "ok":
            assert r["final_weights"] is not None and r["final_cost"] is not None
        else:
            assert r["final_weights"] is None


@pytest.mark.parametrize("change, problem", [
    ({}, None), ({"optimizer": " AdaGrad "}, None), ({"gradient_mode": " MEAN "}, "gradient_mode"),
    ({"accumulator": "other"}, None), ({"accumulator": "other", "optimizer": "adagrad"}, "accumulator"),
    ({"dataset": "empty", "accumulator": "other", "optimizer": "adagrad"}, "no_clean_rows"),
])
def test_first_problem_of_a_request(change, problem):
    request = {
        "optimizer": "sgd", "steps": 5, "learning_rate": 0.1, "momentum": 0.9, "batch_fraction": 0.5, "block_size": 3,
        "random_state": 1, "gradient_mode": "mean", "accumulator": None, "init_weights": None, "dataset": "d",
    }
    assert training.request_problem(request | change, {"d": 2, "empty": 2}, {"d"}) == problem


def test_curves_grid_and_given_weights(spark, base):
    curves = training.compare_optimizer_curves(spark, base)
    assert curves.count() == 2 * (199 - 1)
    grid = training.training_grid_search(spark, base).collect()
    assert sorted(r["rank"] for r in grid) == list(range(1, 13))
    given = training.train_from_given_weights(spark, base).orderBy("entry").collect()
    init = [-0.6667, -0.3907, -0.0335, -2.5093, -1.8036, 0.1851, 1.3571, 0.5431, 0.9198]
    assert given[0]["weights"] == pytest.approx(init) and len(given) == 5 + 2
    cost = regression.regression_cost(spark, base, "wind_yield", init).first()["cost"]
    assert given[0]["batch_cost"] == pytest.approx(cost, rel=1e-9)


def test_resume_keeps_the_checkpoint_prefix(spark, base, scratch):
    out = training.resume_stopped_training(spark, base, 10022, out=scratch).orderBy("entry").collect()
    last = training.final_model_from_checkpoints(spark, base).where("run_id = 10022").first()
    c = last["last_entry"]
    assert len(out) == 50 + 2
    assert out[c]["weights"] == pytest.approx(last["weights"]) and not out[c]["resumed"] and out[c + 1]["resumed"]


def test_history_table_rerun_is_idempotent(spark, base, scratch):
    a = training.write_training_history(spark, base, out=scratch).count()
    b = training.write_training_history(spark, base, out=scratch)
    assert b.count() == a
    assert b.groupBy("run_id", "entry", "feature").count().where("count > 1").count() == 0


def test_kmeans_laws(spark, base):
    best = clustering.kmeans_best_of_restarts(spark, base).collect()
    pts = clustering.segment_points(spark, base, clustering.DEFAULT_SEGMENT, dedupe=False).count()
    assert sum(r["size"] for r in best) == pts
    by_k = {r["k"]: r for r in clustering.kmeans_cost_by_k(spark, base).collect()}
    feats = np.array([r["features"] for r in clustering.segment_points(spark, base, clustering.DEFAULT_SEGMENT, False).collect()])
    assert by_k[1]["clusters"] == 1
    assert by_k[1]["sse"] == pytest.approx(float(((feats - feats.mean(axis=0)) ** 2).sum()), rel=1e-9)
    trace = clustering.kmeans_round_trace(spark, base).collect()
    sse = [r["sse"] for r in sorted(trace, key=lambda r: r["iteration"]) if r["feature"] == 0 and r["cluster_id"] == 0]
    assert all(b <= a + 1e-9 for a, b in zip(sse, sse[1:]))


def test_cluster_requests(spark, base, scratch):
    rows = clustering.run_cluster_requests(spark, base, out=scratch).collect()
    rejected = [r for r in rows if r["status"] == "rejected"]
    assert {r["run_id"] for r in rejected} == {90021}
    assert all(r["cluster_id"] is None for r in rejected)


def test_cluster_point_table_writes_outputs(spark, base, scratch):
    out = clustering.cluster_point_table(spark, base, out=scratch)
    assert out.count() == out.select("point_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/centres").count() >= 1
    assert spark.read.parquet(f"{scratch}/excluded").first()["excluded"] >= 0


def test_csv_clustering_fails_on_files_of_different_widths(spark, base):
    with pytest.raises(ValueError, match="have widths"):
        csv_points.cluster_csv_files(spark, base, prefix="points/")
    trace = csv_points.cluster_csv_files(spark, base)
    assert {r["iteration"] for r in trace.collect()} == {1, 2, 3, 4, 5}


def test_export_and_sink(spark, base, scratch):
    rows = dataset_ops.export_sorted_rows(spark, base, out=f"{scratch}/export").collect()
    assert sorted(r["pos"] for r in rows) == list(range(len(rows)))
    files = sorted(spark.read.parquet(f"{scratch}/export/rows").inputFiles())
    ordered = [r["pos"] for f in files for r in spark.read.parquet(f).collect()]
    assert ordered == sorted(ordered)
    n = examples.clean(spark, base).count()
    assert dataset_ops.deliver_rows_to_sink(spark, base, out=f"{scratch}/sink").count() == n
    assert dataset_ops.deliver_rows_to_sink(spark, base, out=f"{scratch}/sink").count() == n


def test_custom_reduce_and_fold_match_brute_force(spark, base):
    ex = spark.read.parquet(f"{base}/examples.parquet").select("example_id", "target").collect()
    finite = [(r["example_id"], r["target"]) for r in ex if r["target"] is not None and math.isfinite(r["target"])]
    best = max(finite, key=lambda t: (t[1], -t[0]))
    got = dataset_ops.reduce_rows_custom(spark, base).first()
    assert (got["example_id"], got["target"]) == best
    agg = dataset_ops.aggregate_rows_custom(spark, base).first()
    vals = np.array([t for _, t in finite])
    assert agg["n"] == len(vals) and agg["mean"] == pytest.approx(vals.mean()) and agg["stddev"] == pytest.approx(vals.std())
    assert dataset_ops.map_rows_custom(spark, base).count() == len(ex)


def test_approximate_answers_within_bounds(spark, base):
    exact = {r["dataset"]: r["distinct_examples"] for r in examples.count_examples_by_dataset(spark, base).collect()}
    for r in examples.approx_distinct_examples(spark, base).collect():
        assert abs(r["approx_distinct"] - exact[r["dataset"]]) <= 0.05 * exact[r["dataset"]]
    long = examples._long_clean(spark, base).groupBy("dataset", "position").agg(F.sort_array(F.collect_list("value")).alias("v"))
    values = {(r["dataset"], r["position"]): r["v"] for r in long.collect()}
    for r in examples.approx_feature_quantiles(spark, base).collect():
        v = values[(r["dataset"], r["position"])]
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == r["value"]]
        assert r["n"] == n
        assert any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks)


def test_samples_and_batches_have_exact_sizes(spark, base):
    assert batches.sample_exact_count(spark, base, 37).count() == 37
    with pytest.raises(ValueError):
        batches.sample_exact_count(spark, base, 10 ** 9)
    n = spark.read.parquet(f"{base}/feature_points.parquet").select("point_id").distinct().count()
    assert batches.exact_fraction_sample(spark, base, 0.3).count() == math.floor(0.3 * n + 0.5)
    assert batches.sample_fraction_with_replacement(spark, base, 1.5).count() == math.floor(1.5 * n + 0.5)
    with pytest.raises(ValueError):
        batches.minibatch_rows_per_block(spark, base, fraction=0.5)


def test_kfold(spark, base):
    rows = training.kfold_cost(spark, base, folds=3, steps=30).collect()
    n = {r["dataset"]: r["count"] for r in examples.clean(spark, base).groupBy("dataset").count().collect()}
    assert len(rows) == 40
    for r in rows:
        assert r["folds"] == 3 and r["n"] == n[r["dataset"]] and r["test_cost"] >= 0


def test_a_resumption_can_be_resumed(spark, base, scratch):
    first = training.resume_stopped_training(spark, base, 10022, out=f"{scratch}/a").orderBy("entry").collect()
    again = training.resume_stopped_training(spark, base, 10022, out=f"{scratch}/b",
                                             checkpoints=f"{scratch}/a/checkpoints").orderBy("entry").collect()
    assert len(again) == len(first)
    assert all(not r["resumed"] for r in again)
    assert [r["weights"] for r in again] == [pytest.approx(r["weights"]) for r in first]
