"""Current versions, clean examples and rejection reasons on hand-made rows, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from sparkfit.operators.cleaning import clean_examples, latest_versions, rejection_reason, with_spec

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)
SCHEMA = ("example_id long, dataset string, event_time timestamp, ingested_at timestamp, batch_id long, "
          "target double, features array<double>, origin string")


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def rows():
    """Deliveries made up for the test, including corrupted targets and features."""
    nan, inf = float("nan"), float("inf")
    return [
        # 1: delivered twice identically, then corrected with a later arrival.
        (1, "a", ts(0), ts(1), 10, 5.0, [1.0, 2.0], "f1"),
        (1, "a", ts(0), ts(1), 10, 5.0, [1.0, 2.0], "f1"),
        (1, "a", ts(0), ts(90), 11, 6.0, [1.0, 2.5], "f2"),
        # 2: same arrival time twice, the greater batch wins.
        (2, "a", ts(0), ts(5), 20, 1.0, [0.0, 0.0], "f1"),
        (2, "a", ts(0), ts(5), 21, 2.0, [0.0, 1.0], "f3"),
        # 3: the latest version is not clean, so the example leaves the clean view.
        (3, "a", ts(0), ts(1), 10, 1.0, [1.0, 1.0], "f1"),
        (3, "a", ts(0), ts(9), 12, float("nan"), [1.0, 1.0], "f4"),
        # Every kind of reject, once each.
        (4, "zzz", None, ts(1), 10, 1.0, [1.0, 1.0], "f1"),
        (5, "a", None, ts(1), 10, None, [1.0, 1.0], "f1"),
        (6, "a", None, ts(1), 10, inf, [1.0, 1.0], "f1"),
        (7, "a", None, ts(1), 10, 1.0, None, "f1"),
        (8, "a", None, ts(1), 10, 1.0, [1.0], "f1"),
        (9, "a", None, ts(1), 10, 1.0, [None, 1.0], "f1"),
        (10, "a", None, ts(1), 10, 1.0, [nan, 1.0], "f1"),
        (11, "a", None, ts(1), 10, 1.0, [1.0, -inf], "f1"),
        (12, "b", None, ts(1), 10, -3.0, [7.0], "f1"),
    ]


def frames(spark):
    ex = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    specs = spark.createDataFrame([("a", 2), ("b", 1)], "dataset string, n_features int")
    return ex, specs


def test_latest_versions(spark):
    ex, _ = frames(spark)
    cur = {r["example_id"]: r for r in latest_versions(ex).collect()}
    assert len(cur) == 12
    assert (cur[1]["target"], cur[1]["batch_id"]) == (6.0, 11)
    assert (cur[2]["target"], cur[2]["batch_id"]) == (2.0, 21)
    assert cur[3]["batch_id"] == 12


def test_clean_examples(spark):
    ex, specs = frames(spark)
    got = sorted((r["example_id"], r["target"]) for r in clean_examples(ex, specs).collect())
    assert got == [(1, 6.0), (2, 2.0), (12, -3.0)]
    assert [r["example_id"] for r in clean_examples(ex, specs, "b").collect()] == [12]


def test_rejection_reasons_in_order(spark):
    ex, specs = frames(spark)
    judged = with_spec(ex, specs).withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    got = sorted((r["example_id"], r["reason"]) for r in judged.collect())
    assert got == [
        (3, "bad_target"), (4, "unknown_dataset"), (5, "null_target"), (6, "bad_target"), (7, "null_features"),
        (8, "bad_width"), (9, "null_element"), (10, "bad_element"), (11, "bad_element"),
    ]
