"""Least-squares regression over examples with feature arrays.

``x = [1] + features`` (the intercept is an ordinary leading feature),
``e = x . w - target``, cost ``J = sum(e^2) / 2n`` and gradient ``sum(e * x)``
(a sum, not divided by ``n``). All passes run as Spark aggregations; only
``d``-sized model state reaches the driver.

For training, a batch's cost and gradient at any ``w`` follow from its
sufficient statistics ``n``, ``X'X``, ``X'y`` and ``y'y``:
``sum(e^2) = w'X'Xw - 2w'X'y + y'y`` and ``g = X'Xw - X'y``. Statistics add up
over rows, so they are partially aggregated per block and summed per step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.functions.vectors import element


def design_columns(features: str, width: int) -> list[Column]:
    """``x_0 = 1`` and ``x_j = features[j - 1]``; missing elements (narrower runs) are 0."""
    return [F.lit(1.0)] + [F.coalesce(element(features, j), F.lit(0.0)) for j in range(width - 1)]


def prediction(features: str, weights: Sequence[float]) -> Column:
    """``w0 + sum_j w[j] * features[j - 1]``, unrolled."""
    total = F.lit(float(weights[0]))
    for j, w in enumerate(weights[1:]):
        total = total + element(features, j) * F.lit(float(w))
    return total


def stat_names(width: int) -> list[str]:
    names = ["n", "yy"] + [f"xy{i}" for i in range(width)]
    names += [f"xx{i}_{j}" for i in range(width) for j in range(i, width)]
    return names


def stat_aggregates(x: list[Column], y: Column) -> list[Column]:
    """Aggregates of ``n, y'y, X'y, X'X`` (upper triangle), named as :func:`stat_names`."""
    width = len(x)
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(x[i] * y).alias(f"xy{i}") for i in range(width)]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx{i}_{j}") for i in range(width) for j in range(i, width)]
    return aggs


def resum(width: int) -> list[Column]:
    """Aggregates that add statistics rows together."""
    return [F.sum(c).alias(c) for c in stat_names(width)]


class Stats:
    """Sufficient statistics of one batch, unpacked on the driver."""

    __slots__ = ("n", "yy", "xy", "xx")

    def __init__(self, row: dict, width: int):
        self.n = float(row["n"] or 0.0)
        self.yy = float(row["yy"] or 0.0)
        self.xy = np.array([float(row[f"xy{i}"] or 0.0) for i in range(width)])
        xx = np.zeros((width, width))
        for i in range(width):
            for j in range(i, width):
                v = float(row[f"xx{i}_{j}"] or 0.0)
                xx[i, j] = v
                xx[j, i] = v
        self.xx = xx

    def sse(self, w: np.ndarray) -> float:
        """``sum(e^2)`` at ``w``: infinite if it is too large for a double, and 0 if rounding makes it negative."""
        with np.errstate(over="ignore", invalid="ignore"):
            total = float(w @ self.xx @ w - 2.0 * w @ self.xy + self.yy)
        return max(0.0, total) if np.isfinite(total) else float("inf")

    def cost(self, w: np.ndarray) -> float:
        return self.sse(w) / (2.0 * self.n)

    def gradient(self, w: np.ndarray) -> np.ndarray:
        return self.xx @ w - self.xy


def cost_and_gradient(df: DataFrame, features: str, target: str, weights: Sequence[float],
                      by: Sequence[str] = ()) -> DataFrame:
    """``n``, ``cost`` and ``gradient`` (array) of ``weights`` over ``df``, per group.

    A direct pass: residuals are computed per row, not from statistics.
    """
    width = len(weights)
    x = design_columns(features, width)
    e = prediction(features, weights) - F.col(target)
    grads = [F.sum(e * x[j]) for j in range(width)]
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(e * e) / (F.lit(2.0) * F.count(F.lit(1)))).alias("cost"),
        F.array(*grads).alias("gradient"),
    )


def _partition_r(width_col: str, key_cols: list[str]):
    """A ``mapInPandas`` function: per partition and key, the R factor of ``[X | y]``."""

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, grp in pdf.groupby(key_cols, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                width = int(grp[width_col].iloc[0])
                feats = np.vstack(grp["features"].to_numpy()).astype(float).reshape(len(grp), width - 1)
                m = np.column_stack([np.ones(len(grp)), feats, grp["target"].to_numpy(dtype=float)])
                prev = acc.get(key)
                rows, total = len(grp), float(grp["target"].sum())
                if prev is not None:
                    m = np.vstack([prev[0], m])
                    rows, total = rows + prev[1], total + prev[2]
                acc[key] = (np.linalg.qr(m, mode="r"), rows, total)
        out = []
        for key, (r, rows, total) in acc.items():
            rec = dict(zip(key_cols, key))
            rec.update(r=r.ravel().tolist(), cols=int(r.shape[1]), rows=rows, total=total)
            out.append(rec)
        if out:
            yield pd.DataFrame(out)

    return run


# Below this share of the largest, a singular value of the scaled columns counts as zero.
RANK_TOLERANCE = 1e-10


def _stacked(pdf: pd.DataFrame) -> np.ndarray:
    """The R factor of all rows behind the R factors in ``pdf``."""
    cols = int(pdf["cols"].iloc[0])
    return np.linalg.qr(np.vstack([np.asarray(r, float).reshape(-1, cols) for r in pdf["r"]]), mode="r")


def _solve_r(r: np.ndarray) -> tuple[list[float], bool]:
    """Weights with the least squared error, of the smallest norm if there are several; whether they are the only ones."""
    d = r.shape[1] - 1
    rr = np.zeros((d, d))
    z = np.zeros(d)
    k = min(r.shape[0], d)
    rr[:k, :] = r[:k, :d]
    z[:k] = r[:k, d]
    w, *_ = np.linalg.lstsq(rr, z, rcond=1e-12)
    sizes = np.linalg.norm(rr, axis=0)
    unique = bool(sizes.all()) and np.linalg.svd(rr / sizes, compute_uv=False).min() > RANK_TOLERANCE
    return w.tolist(), bool(unique)


def _merge_r(key_cols: list[str]):
    """An ``applyInPandas`` function: stack a key's R factors and solve the least-squares problem."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        weights, unique = _solve_r(_stacked(pdf))
        rec = {c: pdf[c].iloc[0] for c in key_cols}
        rec.update(n=int(pdf["rows"].sum()), weights=weights, unique=unique)
        return pd.DataFrame([rec])

    return run


def _earlier_fits(key_cols: list[str], step: str):
    """An ``applyInPandas`` function: for each step of a key, the fit to all rows of earlier steps."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out, so_far, rows, total = [], None, 0, 0.0
        for value, part in pdf.groupby(step, sort=True):
            weights, unique = _solve_r(so_far) if rows else (None, False)
            rec = {c: pdf[c].iloc[0] for c in key_cols}
            rec.update(n=rows, weights=weights if unique else None, mean=total / rows if rows else None)
            out.append({**rec, step: value})
            own = _stacked(part)
            so_far = own if so_far is None else np.linalg.qr(np.vstack([so_far, own]), mode="r")
            rows += int(part["rows"].sum())
            total += float(part["total"].sum())
        return pd.DataFrame(out)

    return run


def _factors(df: DataFrame, by: list[str], width_col: str) -> tuple[DataFrame, str]:
    """Per partition and group the R factor of ``[X | y]`` and the sum of targets, and the group columns' types."""
    key_types = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in by)
    schema = f"{key_types}, r array<double>, cols int, rows long, total double"
    return df.select(*by, width_col, "features", "target").mapInPandas(_partition_r(width_col, by), schema), key_types


def least_squares(df: DataFrame, by: Sequence[str], width_col: str = "width") -> DataFrame:
    """Exact least-squares weights per group: ``(by..., n, weights, unique)``.

    ``df`` holds ``features`` (finite, ``width - 1`` wide), ``target`` and the
    ``width_col`` of its group. Each partition reduces its rows to the R factor
    of a QR decomposition of ``[X | y]`` (``width + 1`` rows per group and
    partition), so only those small factors are shuffled; stacking and
    re-factoring them per group gives the same R as one QR of all rows. Where
    several minimisers exist the one of smallest norm is returned, and
    ``unique`` is false.
    """
    by = list(by)
    partial, key_types = _factors(df, by, width_col)
    return partial.groupBy(*by).applyInPandas(_merge_r(by), f"{key_types}, n long, weights array<double>, unique boolean")


def least_squares_of_earlier_steps(df: DataFrame, by: Sequence[str], step: str, width_col: str = "width") -> DataFrame:
    """For each ``step`` of a group, the fit to its rows of all smaller steps: ``(by..., step, n, weights, mean)``.

    ``mean`` is the mean target of those ``n`` rows. ``weights`` is null where they are
    not the only minimisers. The rows are read once: factors of single steps are
    added up, step by step.
    """
    by = list(by)
    partial, _ = _factors(df, [*by, step], width_col)
    types = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in [*by, step])
    return partial.groupBy(*by).applyInPandas(_earlier_fits(by, step), f"{types}, n long, weights array<double>, mean double")
