"""Exactly-once building blocks for micro-batch and incremental jobs.

A :class:`BatchStore` keeps one folder per batch id (``<root>/batch_id=N``).
Writing a batch overwrites that batch's folder only, so replaying a batch
(after a restart, Structured Streaming re-runs the last uncommitted batch with
the same id and the same rows) replaces its earlier attempt instead of adding
to it.  Readers see the union of all batches; "latest row per key" reads give
upsert semantics without a table format that supports MERGE.

Only such reads need to know which batch was written last.  A store of partial
results, which are merged in any order, is made with ``ordered=False``; writing
to it costs the same however many batches it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, ordered: bool = True):
        self.spark = spark
        self.ordered = ordered
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace the rows of a batch; in an ordered store they count as newer than all rows written before."""
        number = (self.read().agg(F.max("written")).first()[0] or 0) + 1 if self.ordered else None
        (df.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields])
         .withColumn("written", F.lit(number).cast("long"))
         .write.mode("overwrite").parquet(f"{self.root}/batch_id={int(batch_id)}"))

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def read(self) -> DataFrame:
        """All batches, with their ``batch_id``; empty (typed) when none was written."""
        full = T.StructType(self.schema.fields + [T.StructField("written", T.LongType()),
                                                  T.StructField("batch_id", T.LongType())])
        if not self._exists():
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.root)

    def batch(self, batch_id: int) -> DataFrame:
        """The stored rows of one batch."""
        return self.read().where(F.col("batch_id") == int(batch_id))

    def latest(self, keys: list[str], among: DataFrame | None = None) -> DataFrame:
        """The row written last for each key (of those in ``among``), whatever the order of the batch ids."""
        if not self.ordered:
            raise ValueError(f"{self.root} does not keep the order of its batches")
        rows = self.read() if among is None else self.read().join(among, keys, "left_semi")
        newest = F.max(F.struct("written", *(f.name for f in self.schema.fields))).alias("row")
        return rows.groupBy(*keys).agg(newest).select("row.*").drop("written")


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``folder``.

    ``<folder>/<name>.parquet`` is either a folder of part files, where new
    parts land, or a single file; in that case the file is picked out of
    ``folder`` by name, so several tables can share one landing folder.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes what is available now, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
