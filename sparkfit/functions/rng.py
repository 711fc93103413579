"""Reproducible randomness from a keyed hash.

Spark's ``rand(seed)`` and ``DataFrame.sample`` depend on how rows are
partitioned. Every random choice in this package is instead a pure function of
``(seed, stream, key)``, so the same seed picks the same rows on any
partitioning, and other engines (for example DuckDB, for test oracles) can
recompute it:

* ``h(seed, stream, key)``: the first 13 hex digits of ``md5('seed:stream:key')``
  read as a 52-bit integer;
* ``u(seed, stream, key) = (h + 0.5) / 2**52``, uniform and strictly inside (0, 1);
* ``z(seed, j)``: a standard normal by the Box-Muller transform of two uniforms.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)

# Names of the independent random streams used by the jobs.
STREAM_SAMPLE = "sample"   # exact samples without replacement
STREAM_STRIDE = "stride"   # whole-block mini-batches: the permutation's stride ...
STREAM_SHIFT = "shift"     # ... and its shift
STREAM_DRAW = "draw"       # draws with replacement
STREAM_ROW = "row"         # row-wise mini-batches inside blocks
STREAM_INIT = "init"       # k-means starting points
STREAM_SPLIT = "split"     # hold-out and fold assignment


def _as_str(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def hash52(seed, stream: str, key) -> Column:
    """``h(seed, stream, key)`` as a bigint column; seed and key may be columns."""
    digest = F.md5(F.concat_ws(":", _as_str(seed), F.lit(stream), _as_str(key)))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def uniform(seed, stream: str, key) -> Column:
    """``u(seed, stream, key)``: a double strictly between 0 and 1."""
    return (hash52(seed, stream, key).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def normal(seed, key) -> Column:
    """``z(seed, key)``: a standard normal draw."""
    u1 = uniform(seed, "g1", key)
    u2 = uniform(seed, "g2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def hash52_value(seed, stream: str, key) -> int:
    """Driver-side twin of :func:`hash52` for parameter-sized values."""
    text = f"{seed}:{stream}:{key}".encode()
    return int(hashlib.md5(text).hexdigest()[:13], 16)


def uniform_value(seed, stream: str, key) -> float:
    return (hash52_value(seed, stream, key) + 0.5) / TWO_POW_52


def normal_value(seed, key) -> float:
    u1 = uniform_value(seed, "g1", key)
    u2 = uniform_value(seed, "g2", key)
    return math.sqrt(-2.0 * math.log(u1)) * math.cos(2.0 * math.pi * u2)


def normal_vector(width: int, seed) -> list[float]:
    """Seeded standard-normal weights ``[z(seed, 0), ..., z(seed, width - 1)]``."""
    return [normal_value(seed, j) for j in range(width)]


def round_half_up(x: float) -> int:
    """``floor(x + 0.5)``; Python's ``round`` goes to even and must not be used for sizes."""
    return int(math.floor(x + 0.5))
