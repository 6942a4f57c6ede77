"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframe.session import shared_dir


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    Above the bound the plain DataFrame is returned and Spark shuffles both
    sides instead, so a table that grows unexpectedly never overloads the
    executors' memory.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable
    checkpoint, survives executor loss) and return the re-read frame."""
    spark: SparkSession = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/chatframe/rdd-checkpoints")
    return df.checkpoint(eager=True)


def scalar(df: DataFrame, default=None):
    """The single value of a one-row, one-column aggregate (a bounded result)."""
    row = df.first()
    value = row[0] if row is not None else None
    return default if value is None else value
