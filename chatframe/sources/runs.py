"""Stored outputs that follow their input.

Every write of a batch goes to a folder of its own, and a small log tells which
folder is current for which batch id. So an empty result replaces the rows of
an earlier run, a retried batch counts once, and a result that was returned
before stays readable. Nothing is ever overwritten or removed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG = "batch_id long, run string, written long"


def write_run(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the current content of ``batch_id`` and return it read back."""
    spark, run = df.sparkSession, uuid.uuid4().hex
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(_folder(path, batch_id, run))
    log = spark.createDataFrame([(int(batch_id), run, time.time_ns())], LOG)
    log.coalesce(1).write.mode("append").parquet(f"{path}/runs/{int(batch_id)}")
    return spark.read.schema(df.schema).parquet(_folder(path, batch_id, run))


def _folder(path: str, batch_id: int, run: str) -> str:
    return f"{path}/data/batch_id={batch_id}/run={run}"


def current_runs(spark: SparkSession, path: str, batches: Iterable[int] | None = None) -> dict[int, str]:
    """The current run of each batch id, or of the given ones, whose log entries
    are then the only ones read."""
    wanted = "*" if batches is None else "{" + ",".join(str(int(b)) for b in batches) + "}"
    try:
        rows = spark.read.schema(LOG).parquet(f"{path}/runs/{wanted}").collect()
    except AnalysisException:
        return {}
    return {r.batch_id: r.run for r in sorted(rows, key=lambda r: r.written)}


def read_runs(
    spark: SparkSession, path: str, schema: T.StructType, batches: Iterable[int] | None = None, before: int | None = None
) -> DataFrame:
    """Current rows of all batches, of the given ``batches``, or of those
    ``before`` a batch id; empty when there are none."""
    runs = current_runs(spark, path, batches)
    folders = [_folder(path, batch, run) for batch, run in runs.items() if before is None or batch < before]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(schema.fieldNames())
