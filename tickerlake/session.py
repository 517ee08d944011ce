"""Session-level helpers shared by the jobs: table loading, checked broadcasts
and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; a larger
# one falls back to a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count runs the (small, already aggregated) dimension once; above
    ``max_rows`` the frame is returned unmarked and the join shuffles instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if the cluster sets one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Uses a reliable checkpoint so that a lost executor does not force a
    recomputation from the sources; the frame is cached while the checkpoint
    is written, so it is computed once. Fails when no checkpoint folder is set.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; a shared checkpoint folder is required")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def unique_name(prefix: str) -> str:
    """A fresh name for a temporary view or folder of this run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession) -> str:
    """The folder that holds the session's tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses: in the shared checkpoint
    folder when the cluster names one (survives lost executors), otherwise
    cached."""
    if checkpoint_dir(df.sparkSession):
        return cut_lineage(df)
    return df.persist()
