"""Where jobs put their side outputs, and the inputs most jobs share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframe.operators.common import scalar
from chatframe.session import shared_dir
from chatframe.sources.runs import write_run
from chatframe.sources.tables import read_table

# Batch id of the snapshot a batch job writes after the stored one.
NEXT_BATCH = 1


def job_target(spark: SparkSession, job: str, root: str) -> str:
    """Stable output folder of ``job`` for the tables under ``root``, below
    the shared checkpoint folder; reruns write to the same place and replace
    their own batch."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/chatframe/{job}/{digest}"


def write_side(df: DataFrame, path: str) -> DataFrame:
    """Write a side output of this run, which replaces an earlier run's, and
    return it read back."""
    return write_run(df, path, NEXT_BATCH)


def reminders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reminders")


def high_water_mark(rem: DataFrame) -> int:
    """Largest id issued so far, as far as the stored table shows."""
    return int(scalar(rem.agg(F.max("id")), 0))


def stage(df: DataFrame, spark: SparkSession, job: str, root: str, name: str) -> DataFrame:
    """Write an intermediate used several times by ``job`` once and read it
    back: later steps reuse it instead of recomputing its lineage, and a
    lost executor costs a re-read rather than a recomputation."""
    return write_side(df, f"{job_target(spark, job, root)}/stage/{name}")


def stager(spark: SparkSession, job: str, root: str) -> Callable[[DataFrame, str], DataFrame]:
    """``stage`` for one job, for operators that store their own pieces."""
    return lambda df, name: stage(df, spark, job, root, name)
