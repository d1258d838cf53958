"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretree.session import table_path

# A word is a run of anything but the space and the control characters 9 to 13.
WORD_BREAK = r"[ \t\n\x0B\f\r]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def col(name: str) -> Column:
    """Column by its exact name, also where the name holds dots or blanks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unit_hash(*parts: Column) -> Column:
    """A double spread evenly over [0, 1), fixed by the values of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0 ** -53)


def sums_after(df: DataFrame, key: str, values: Mapping[str, str], block: int = 4096) -> DataFrame:
    """Add sums over all rows with a larger ``key``; ``values`` maps each column to its sum's name.

    ``key`` is a unique whole number.  Keys are summed in blocks first, so that
    only one row per block meets in a single task.
    """
    whole = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_block").orderBy(col(key).desc()).rowsBetween(Window.unboundedPreceding, -1)
    cut = df.withColumn("_block", F.floor(col(key) / block))
    blocks = cut.groupBy("_block").agg(*(F.sum(col(v)).alias(f"_{v}") for v in values))
    blocks = blocks.select("_block", *(F.coalesce(F.sum(f"_{v}").over(whole), F.lit(0)).alias(f"_{v}") for v in values))
    return cut.join(blocks, "_block").select(*df.columns, *(
        (F.col(f"_{v}") + F.coalesce(F.sum(col(v)).over(inside), F.lit(0))).alias(out) for v, out in values.items()))
