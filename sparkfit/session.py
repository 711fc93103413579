"""Session-level helpers: reliable checkpoints, output folders and small-side joins.

Every job in the package cuts long lineage by writing to the shared folder the
cluster names in ``spark.checkpoint.dir``. Nothing here ever removes a path it
did not create in the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Row-count limit up to which a side table is broadcast. Above it the join
# falls back to a regular shuffle join planned by Spark.
BROADCAST_MAX_ROWS = 1_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh temporary folder, because there every task runs on
    the same machine; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="sparkfit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used wherever later steps rely on a fixed partitioning (range boundaries are
    sampled and may differ between actions) or on surviving executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for the tables a job writes, under ``base`` or the checkpoint root."""
    root = base or checkpoint_root(spark)
    path = f"{root.rstrip('/')}/sparkfit-out/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can open a local-mode path."""
    return path[len("file:"):] if path.startswith("file:") else path


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unchanged, so Spark plans an ordinary shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_within(df: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when its rows are bounded by ``row_bound``, known from the job's parameters.

    For frames built from run settings (one row per run and step, say) the
    bound is proven by construction, so no counting job is needed.
    """
    return F.broadcast(df) if row_bound <= max_rows else df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
