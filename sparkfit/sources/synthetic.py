"""Seeded synthetic regression data, ``y = intercept + slope * x + noise``.

``x = u(seed, 'x0', id)`` is uniform on (0, 1) and the noise is
``u(seed, 'noise', id) / 100``, uniform on (0, 0.01), so the best fit has
intercept ``intercept + 0.005``. Rows are generated from ids on the executors;
``ids`` may be a range size or a frame with an ``id`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.rng import uniform


def linear_examples(spark: SparkSession, ids, seed: int = 42, intercept: float = 3.0, slope: float = 10.0) -> DataFrame:
    """``(id, target, features)`` with one feature; the intercept term is not included."""
    frame = spark.range(int(ids)) if isinstance(ids, int) else ids.select(F.col("id").cast("long"))
    x = uniform(seed, "x0", F.col("id"))
    noise = uniform(seed, "noise", F.col("id")) / F.lit(100.0)
    return frame.select(
        "id",
        (F.lit(float(intercept)) + F.lit(float(slope)) * x + noise).alias("target"),
        F.array(x).alias("features"),
    )
