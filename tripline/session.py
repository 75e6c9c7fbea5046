"""Session-level helpers: where shared scratch output goes and how big sides are checked."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when a count proves it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them under this folder,
    never on a machine-local path, so they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # In local mode every executor thread shares this machine's disk, so a
        # temporary folder is shared storage; set it only because none was given.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripline-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# A side is broadcast without a job when the optimizer bounds its size by this many bytes.
BROADCAST_PLAN_BYTES = 8 << 20


def plan_size_bound(df: DataFrame) -> int | None:
    """The optimizer's upper bound on ``df``'s size in bytes, or None when it has none.

    For a file scan the bound comes from the files' sizes; projections and filters
    only shrink it. Sides with no statistics (a checkpoint, a Python source)
    report Spark's "unknown" default, treated here as no bound.
    """
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    default = int(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)).rstrip("b"))
    return None if size >= default else size


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_plan_bytes: int = BROADCAST_PLAN_BYTES
) -> DataFrame:
    """Broadcast ``df`` only if its size is proven small; otherwise leave the join to a shuffle.

    The proof is the optimizer's size bound when that is at most
    ``max_plan_bytes`` (no job runs), else a count showing at most ``max_rows``
    rows (one small job). Beyond both, ``df`` is returned unchanged and Spark
    plans a shuffle join.
    """
    bound = plan_size_bound(df)
    if bound is not None and bound <= max_plan_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised under the checkpoint root, cutting its lineage (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
