"""A global shuffle into shards that works within the memory of one task.

The first pass scatters rows by seeded hashes: the key picks the shard, and the
row's place in its input picks one of the shard's buckets, each small enough for
memory.  The second pass does a Fisher-Yates shuffle of each bucket and writes
it.  Every shard is then the sequence of its buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuretree.llm.frames import col
from featuretree.session import materialize


def shard_of(key: Column, n_shards: int, seed: int = 0) -> Column:
    """The shard whose own hash of ``key`` is largest.

    One more shard can only win keys for itself, so no key moves between the
    old ones.  A null key has a shard like any other.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard"))
             for s in range(n_shards)]
    return F.greatest(*draws)["shard"] if n_shards > 1 else F.lit(0)


def write_shards(docs: DataFrame, path: str, n_shards: int = 16, key: str = "doc_id",
                 text: str = "text", seed: int = 0, bucket_bytes: int = 4 << 20) -> None:
    """Write all rows of ``docs`` to the new folder ``path``, one sub-folder for each shard.

    Besides the columns of ``docs``, in ``row``, files hold ``bucket`` and ``place`` there.
    Rows that share a key share its shard but not its bucket.  An
    empty table leaves a folder without rows.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length(col(text)), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(1, math.ceil(size / n_shards / bucket_bytes))
    number = F.monotonically_increasing_id()
    rows = docs.select(shard_of(col(key), n_shards, seed).alias("shard"), number.alias("number"),
                       F.struct(*(col(c) for c in docs.columns)).alias("row"))
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(buckets)).cast("int"))
    # Sorted first, because rows arrive in no fixed order and the same seed should give the same shuffle.
    shuffled = scattered.groupBy("shard", "bucket").agg(F.shuffle(
        F.array_sort(F.collect_list(F.struct("number", "row")), lambda a, b: F.signum(a["number"] - b["number"]).cast("int")),
        F.lit(seed)).alias("rows"))
    (shuffled.select("shard", "bucket", F.posexplode("rows").alias("place", "r"))
     .select("shard", "bucket", "place", "r.row").sortWithinPartitions("shard", "bucket", "place")
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows in ``row`` with their ``shard`` and ``slot``, their place in it from 0 without gaps.

    ``schema`` is that of the rows written, since shards without any row have no file to tell it.
    """
    fields = T.StructType().add("bucket", "integer").add("place", "integer").add("row", schema).add("shard", "integer")
    rows = spark.read.schema(fields).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that its size is known and the rows stay where they are while it is small.
    starts = materialize(rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "bucket-starts")
    return rows.join(starts, ["shard", "bucket"]).select("shard", (F.col("start") + F.col("place")).alias("slot"), "row")
