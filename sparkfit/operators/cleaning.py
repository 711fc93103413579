"""Cleaning raw example deliveries.

Raw ``examples`` hold several deliveries per ``example_id``: exact re-deliveries
and corrected re-sends with a later ``ingested_at``. The current version of an
example is its latest ``ingested_at`` row, ties to the greatest ``batch_id``;
rows tied on both are identical copies and count once. A current version is
*clean* when its dataset is declared in ``dataset_specs``, its target is finite
and its features are non-null, exactly ``n_features`` wide and all finite.

The latest version is found with a grouped ``max`` over a struct that leads with
``(ingested_at, batch_id)``. It is a partial aggregation, so a key repeated a
billion times is combined on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.functions.vectors import all_finite, is_finite
from sparkfit.session import bounded_broadcast

EXAMPLE_COLUMNS = ["example_id", "dataset", "event_time", "ingested_at", "batch_id", "target", "features", "origin"]

# Rejection reasons, in the order the checks are applied.
REASONS = [
    "unknown_dataset",
    "null_target",
    "bad_target",
    "null_features",
    "bad_width",
    "null_element",
    "bad_element",
]


def latest_versions(examples: DataFrame, key: str = "example_id", order=("ingested_at", "batch_id")) -> DataFrame:
    """One row per ``key``: the row that is greatest in ``order``, then in the other columns.

    The remaining columns only break ties between rows that the data promises
    to be identical, which keeps the choice deterministic.
    """
    rest = [c for c in examples.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (
        examples.groupBy(key)
        .agg(F.max(packed).alias("_v"))
        .select(F.col(key), *[F.col(f"_v.{c}").alias(c) for c in [*order, *rest]])
        .select(*examples.columns)
    )


def undisputed_versions(examples: DataFrame) -> DataFrame:
    """The latest version of every example, without those whose latest rows contradict each other.

    Equal rows count once. Rows contradict if they tie on ``ingested_at`` and ``batch_id`` and
    differ elsewhere; such examples are left out.
    """
    digest = F.xxhash64(*examples.columns)
    latest = lambda value: F.max(F.struct("ingested_at", "batch_id", value))
    rest = F.struct(*[c for c in examples.columns if c != "example_id"])
    versions = examples.withColumn("_digest", digest).groupBy("example_id").agg(
        F.max(F.struct("ingested_at", "batch_id", F.col("_digest").alias("digest"), rest.alias("row"))).alias("_v"),
        latest(F.bitwise_not("_digest").alias("digest")).alias("_other"),
    )
    agreed = versions.where(F.col("_v.digest") == F.bitwise_not("_other.digest"))
    return agreed.select("example_id", "_v.row.*").select(*examples.columns)


def spec_widths(specs: DataFrame) -> DataFrame:
    """``(dataset, n_features)`` from the declared dataset schemas, marked for broadcast."""
    return bounded_broadcast(specs.select("dataset", "n_features"))


def with_spec(examples: DataFrame, specs: DataFrame) -> DataFrame:
    """Attach ``n_features`` (null for an undeclared dataset) to every row."""
    return examples.join(spec_widths(specs), "dataset", "left")


def clean_condition(target="target", features="features", width="n_features"):
    return (
        F.col(width).isNotNull()
        & is_finite(target)
        & F.col(features).isNotNull()
        & (F.size(features) == F.col(width))
        & all_finite(features)
    )


def clean_examples(examples: DataFrame, specs: DataFrame, dataset: str | None = None) -> DataFrame:
    """The clean current version of every example, optionally of one dataset.

    Columns are those of ``examples`` plus ``n_features``. The latest version is
    chosen over all deliveries before the dataset filter, so an example whose
    newest delivery moved to another dataset leaves the old one.
    """
    current = with_spec(latest_versions(examples), specs)
    kept = current.where(clean_condition())
    if dataset is not None:
        kept = kept.where(F.col("dataset") == F.lit(dataset))
    return kept


def rejection_reason(target="target", features="features", width="n_features"):
    """The first failed check of a row with ``n_features`` attached, or null when it passes."""
    f = F.col(features)
    return (
        F.when(F.col(width).isNull(), F.lit("unknown_dataset"))
        .when(F.col(target).isNull(), F.lit("null_target"))
        .when(~is_finite(target), F.lit("bad_target"))
        .when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != F.col(width), F.lit("bad_width"))
        .when(F.exists(f, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(f, lambda x: ~is_finite(x)), F.lit("bad_element"))
    )
