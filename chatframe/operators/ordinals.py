"""Dense numbering without funnelling rows through one task.

``row_number()`` over a window with no partition, or over a partition that
one hot chat dominates, puts all those rows in a single task. The helpers
here number rows in pieces and add offsets taken from small count tables:

* ``global_ordinal``: range-partition by the order key, count rows per
  partition, prefix-sum those few counts, add each row's index within its
  partition (the same two-pass scheme as ``zipWithIndex``).
* ``bucketed_ordinal``: number within ``(group, bucket)``, where the bucket
  is a coarse, order-compatible version of the sort key (for example the
  hour of a timestamp), then add per-group prefix sums over the buckets.
  The bucket table grows with the time span, not with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframe.operators.common import checked_broadcast, cut_lineage


def global_ordinal(
    df: DataFrame, order: list[Column], name: str = "ordinal", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole frame.

    ``order`` must be a total order (end with a unique key). Range bounds
    come from sampling, so the partitioned rows are materialized once in the
    shared checkpoint folder; counting and numbering then read the same
    partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    numbered = ranged.join(checked_broadcast(offsets, 1_000_000), "_pid")
    return numbered.withColumn(name, F.col("_offset") + F.col("_idx") + 1).drop(
        "_pid", "_idx", "_offset"
    )


def bucketed_ordinal(
    df: DataFrame,
    group: list[str],
    bucket: Column,
    order: list[Column],
    name: str = "n",
    descending_buckets: bool = True,
    number_type: str = "int",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` following ``order``.

    ``bucket`` must be compatible with ``order``: every row of an earlier
    bucket comes before every row of a later one (buckets in descending
    order when ``descending_buckets``). With no ``group`` the numbering is
    global; the per-bucket count table then has one row per bucket, which
    for time buckets is bounded by the time span, not the data volume.
    """
    keyed = df.withColumn("_bucket", bucket)
    bucket_order = F.col("_bucket").desc() if descending_buckets else F.col("_bucket").asc()
    sizes = keyed.groupBy(*group, "_bucket").agg(F.count("*").alias("_size"))
    over = Window.partitionBy(*group) if group else Window
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                over.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_size")
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    numbered = keyed.withColumn("_rn", F.row_number().over(within)).join(
        offsets, [*group, "_bucket"]
    )
    return numbered.withColumn(name, (F.col("_offset") + F.col("_rn")).cast(number_type)).drop(
        "_bucket", "_offset", "_rn"
    )
