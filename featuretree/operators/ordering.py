"""Exact global row numbers without a single-partition window.

``Window.orderBy(...)`` with no partitioning moves every row into one task.
Instead rows are range-partitioned on the ordering columns (sampled bounds,
so partitions are balanced), sorted inside each partition, numbered locally,
and shifted by the number of rows in earlier partitions.  Only the
per-partition counts, one row per partition, are combined in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretree.session import checkpoint_dir

_LOCAL_BITS = 33   # monotonically_increasing_id keeps the record number in the low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partition_by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the given order.

    With ``partition_by`` numbering restarts for every value of those
    columns.  Rows equal in every ordering column get distinct, consecutive
    numbers in an unspecified order.  The numbered rows are checkpointed so
    the numbers stay fixed when the result is read more than once.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.col(c) for c in partition_by] + list(order)
    ranged = df.repartitionByRange(n_parts, *full_order).sortWithinPartitions(*full_order)
    local = (ranged.withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id()))
    local = local.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
    local = local.drop("_mid").checkpoint(eager=True)
    keys = ["_pid", *partition_by]
    # One row per partition (and group): the size is set by the partition
    # count and the number of groups, never by the number of rows.
    counts = local.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"),
                                      F.min("_local").alias("_first"))
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    offsets = offsets.select(*keys, "_offset", "_first")
    if not partition_by:
        offsets = F.broadcast(offsets)
    return (local.join(offsets, keys)
            .withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1))
            .drop("_pid", "_local", "_offset", "_first"))
