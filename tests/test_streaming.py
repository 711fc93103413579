"""Streams over several micro-batches and restarts give the batch answers, exactly once."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkfit.plans import examples
from sparkfit.streaming import jobs


def land(df, folder, name):
    """Write ``df`` as the single Parquet file ``folder/name``."""
    tmp = f"{folder}/_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, name))


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """The example and point tables of sf0.01 landed as several files in arrival order."""
    folder = str(tmp_path_factory.mktemp("landing"))
    base = f"{data_dir}/sf0.01"
    ex = spark.read.parquet(f"{base}/examples.parquet")
    tagged = ex.withColumn("_p", F.ntile(4).over(Window.orderBy("ingested_at", "example_id", "batch_id"))).persist()
    for p in range(1, 5):
        land(tagged.where(F.col("_p") == p).drop("_p"), folder, f"examples-{p:02d}.parquet")
    land(spark.read.parquet(f"{base}/feature_points.parquet"), folder, "feature_points-01.parquet")
    return base, folder


def test_scores_are_appended_exactly_once(spark, landing, tmp_path):
    base, folder = landing
    out = str(tmp_path / "scores")
    one = jobs.stream_score_examples(spark, base, source=folder, out=out, max_files=1).count()
    two = jobs.stream_score_examples(spark, base, source=folder, out=out, max_files=1).count()
    assert one == two == jobs.stream_score_examples(spark, base, out=str(tmp_path / "single")).count()


def test_an_event_time_in_the_future_changes_no_other_window(spark, landing, tmp_path):
    base, folder = landing[0], tmp_path / "in"
    folder.mkdir()
    ex = spark.read.parquet(f"{base}/examples.parquet").orderBy("ingested_at")
    parts = ex.withColumn("_p", F.ntile(3).over(Window.orderBy("ingested_at", "example_id"))).persist()
    future = parts.where("_p = 1 and event_time is not null").limit(1).withColumn("event_time", F.lit("2099-01-01").cast("timestamp"))
    plain = {tuple(r) for r in jobs.stream_hourly_cost(spark, base, out=str(tmp_path / "plain")).collect()}
    for p in (1, 2, 3):
        rows = parts.where(F.col("_p") == p)
        land((rows.union(future) if p == 1 else rows).drop("_p"), str(folder), f"examples-{p:02d}.parquet")
    got = jobs.stream_hourly_cost(spark, base, source=str(folder), out=str(tmp_path / "out"), max_files=1).collect()
    got = {(r[0], r[1]): r[2] for r in got if r["window_start"].year < 2099}
    assert got == {(r[0], r[1]): r[2] for r in plain}


def test_online_models_and_points(spark, landing, tmp_path):
    base, folder = landing
    sgd = jobs.online_sgd_stream(spark, base, source=folder, out=str(tmp_path / "sgd"), max_files=1).collect()
    assert sorted(r["step"] for r in sgd) == list(range(1, len(sgd) + 1))
    km = jobs.streaming_kmeans(spark, base, source=folder, out=str(tmp_path / "km")).collect()
    assert km and all(len(r["centre"]) == 3 for r in km)
    pts = jobs.stream_assign_points(spark, base, source=folder, out=str(tmp_path / "pts"))
    assert pts.count() > 0


# Small tables made up for the tests below, each stored as a folder of part files.
PART_TABLES = {
    "dataset_specs": ("dataset string, n_features int", [("flow", 1)]),
    "model_weights": ("model_id long, dataset string, weights array<double>, trained_at timestamp", [
        (7, "flow", [1.0, 2.0], "2026-01-01 00:00:00")]),
    "examples": ("example_id long, dataset string, event_time timestamp, ingested_at timestamp, batch_id long, "
                 "target double, features array<double>", [
        (1, "flow", "2026-01-05 00:10:00", "2026-01-05 00:20:00", 0, 3.0, [1.0]),
        (2, "flow", "2026-01-05 00:30:00", "2026-01-05 00:40:00", 0, 4.0, [2.0]),
        (3, "flow", "2026-01-05 01:10:00", "2026-01-05 01:20:00", 1, 1.0, [0.0])]),
    "start_centres": ("segment string, cluster_id int, centre array<double>", [("pump", 0, [0.0]), ("pump", 1, [10.0])]),
    "feature_points": ("point_id long, segment string, observed_at timestamp, features array<double>", [
        (1, "pump", "2026-01-05 00:00:00", [1.0]), (2, "pump", "2026-01-05 01:00:00", [8.0]),
        (3, "pump", "2026-01-05 02:00:00", [3.0])]),
}


@pytest.fixture(scope="module")
def part_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name, (schema, rows) in PART_TABLES.items():
        columns = [c.split() for c in schema.split(", ")]
        text = ", ".join(f"{c} {'string' if kind == 'timestamp' else kind}" for c, kind in columns)
        df = spark.createDataFrame(rows, text).select(*[F.col(c).cast(kind) for c, kind in columns])
        df.repartition(2, columns[0][0]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_labels_of_a_table_of_part_files(spark, part_tables, tmp_path):
    got = jobs.stream_assign_points(spark, part_tables, out=str(tmp_path))
    assert sorted((r["point_id"], r["cluster_id"], r["distance"]) for r in got.collect()) == [
        (1, 0, 1.0), (2, 1, 2.0), (3, 0, 3.0)]


def test_online_model_of_a_table_of_part_files(spark, part_tables, tmp_path):
    got = jobs.online_sgd_stream(spark, part_tables, dataset="flow", out=str(tmp_path)).orderBy("step").collect()
    assert [(r["batch_id"], r["n"]) for r in got] == [(0, 2), (1, 1)]
    assert got[0]["batch_cost"] == 6.25 and got[0]["weights"] == pytest.approx([0.35, 0.55])


def test_counts_of_a_table_of_part_files(spark, part_tables, tmp_path):
    got = jobs.stream_dataset_counts(spark, part_tables, out=str(tmp_path))
    assert [(r["dataset"], str(r["event_day"]), *r[2:]) for r in got.collect()] == [("flow", "2026-01-05", 3, 3)]


def test_hourly_cost_of_a_table_of_part_files(spark, part_tables, tmp_path):
    got = jobs.stream_hourly_cost(spark, part_tables, out=str(tmp_path), max_files=1)
    assert sorted((r["window_start"].hour, r["n"], r["cost"]) for r in got.collect()) == [(0, 2, 0.25), (1, 1, 0.0)]


def test_scores_of_a_table_of_part_files(spark, part_tables, tmp_path):
    got = jobs.stream_score_examples(spark, part_tables, out=str(tmp_path))
    assert sorted((r["example_id"], r["model_id"], r["residual"]) for r in got.collect()) == [
        (1, 7, 0.0), (2, 7, 1.0), (3, 7, 0.0)]


def test_upserts_of_a_table_of_part_files(spark, part_tables, tmp_path):
    got = jobs.stream_upsert_examples(spark, part_tables, out=str(tmp_path))
    assert sorted((r["example_id"], r["target"]) for r in got.collect()) == [(1, 3.0), (2, 4.0), (3, 1.0)]


def test_moving_centres_of_a_table_of_part_files(spark, part_tables, tmp_path):
    got = jobs.streaming_kmeans(spark, part_tables, segment="pump", out=str(tmp_path)).collect()
    assert sorted((r["cluster_id"], r["centre"], r["weight"]) for r in got) == [(0, [2.0], 2.0), (1, [8.0], 1.0)]
