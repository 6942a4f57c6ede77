"""Snapshot storage for the reminder table.

Each snapshot is a batch of its own, next to a one-row record of the id
high-water mark (the largest id ever issued, which a deleted last row must not
lower). Writing a batch id again replaces exactly that batch, also when the new
table is empty, while earlier snapshots stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatframe.sources.runs import read_runs, write_run
from chatframe.sources.tables import REMINDER_COLUMNS, REMINDERS

MARK_SCHEMA = T.StructType(
    [
        T.StructField("high_water_mark", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def write_snapshot(
    df: DataFrame, target: str, batch_id: int, high_water_mark: int | None = None
) -> DataFrame:
    """Persist ``df`` as snapshot ``batch_id`` under ``target`` and return it
    read back. ``high_water_mark`` defaults to the largest id in ``df``."""
    snap = write_run(df.select(*REMINDER_COLUMNS), f"{target}/reminders", batch_id)
    stats = snap.agg(F.max("id").alias("m"), F.count("*").alias("n")).first()
    mark = max(v for v in (high_water_mark, stats["m"], 0) if v is not None)
    marks = df.sparkSession.createDataFrame([(int(mark), int(stats["n"]))], MARK_SCHEMA)
    write_run(marks, f"{target}/high_water_mark", batch_id)
    return snap


def read_snapshot(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    """Snapshot ``batch_id`` as last written."""
    return read_runs(spark, f"{target}/reminders", REMINDERS, batches=[batch_id])


def read_high_water_mark(spark: SparkSession, target: str, batch_id: int) -> int | None:
    row = read_runs(spark, f"{target}/high_water_mark", MARK_SCHEMA, batches=[batch_id]).first()
    return None if row is None else int(row["high_water_mark"])
