"""Incremental maintenance of the label table and the labelled career table.

New rows arrive in batches (any split of the source tables, in any order).
Each batch stores its small per-player (and per-season) partial aggregates
under its batch id; the rows of every player the batch touches are then
recomputed from all partials and upserted into the output by player id.
Replaying a batch overwrites its partials with the same content, so it
cannot change the result, and the final table equals a full rebuild.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuretree.operators.relational import stack_sources
from featuretree.plans import career as C
from featuretree.session import work_dir
from featuretree.sources import catalog
from featuretree.sources.tables import RAW_TABLES, scan_table
from featuretree.streaming.store import BatchStore
from featuretree.streaming.streams import (partial_schema, rollup_from_partials,
                                           rollup_partials)

LABEL_PARTIAL = T.StructType([
    T.StructField(C.KEY, T.StringType()), T.StructField("elected", T.IntegerType()),
    T.StructField("first_year", T.IntegerType()), T.StructField("ballots", T.LongType())])
LABEL_TABLE = T.StructType([
    T.StructField(C.KEY, T.StringType()), T.StructField("inducted", T.StringType()),
    T.StructField("first_year", T.IntegerType()), T.StructField("ballots", T.LongType())])


def _root(spark: SparkSession, name: str, source_dir: str) -> str:
    tag = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/incremental/{name}-{tag}"


def ballot_partials(ballots: DataFrame) -> DataFrame:
    """Per player of one batch: elected flag, first ballot year and ballot rows."""
    player = ballots.where((F.col("category") == F.lit(C.CATEGORY)) & F.col(C.KEY).isNotNull())
    return player.groupBy(C.KEY).agg(
        F.max(F.when(F.col("inducted") == F.lit(C.POSITIVE), 1).otherwise(0)).alias("elected"),
        F.min("yearID").alias("first_year"), F.count(F.lit(1)).alias("ballots"))


def labels_from_partials(partials: DataFrame) -> DataFrame:
    """Merge partials: elected is sticky (any batch), first year the smallest, ballots summed."""
    merged = partials.groupBy(C.KEY).agg(F.max("elected").alias("elected"),
                                         F.min("first_year").alias("first_year"),
                                         F.sum("ballots").alias("ballots"))
    return merged.select(C.KEY, F.when(F.col("elected") == 1, F.lit(C.POSITIVE))
                         .otherwise(F.lit("N")).alias("inducted"), "first_year", "ballots")


class LabelTable:
    """The label table: ballots merged in batches, upserted by player id."""

    def __init__(self, spark: SparkSession, root: str):
        self.partials = BatchStore(spark, f"{root}/partials", LABEL_PARTIAL)
        self.output = BatchStore(spark, f"{root}/table", LABEL_TABLE)

    def merge(self, ballots: DataFrame, batch_id: int) -> None:
        part = ballot_partials(ballots).persist()
        self.partials.write(part, batch_id)
        touched = part.select(C.KEY)
        state = self.partials.read().join(touched, C.KEY, "left_semi")
        self.output.write(labels_from_partials(state), batch_id)
        part.unpersist()

    def current(self) -> DataFrame:
        return self.output.latest([C.KEY]).select(*[f.name for f in LABEL_TABLE.fields])


def batch_of(df: DataFrame, batches: int) -> F.Column:
    """A batch number for every row, from a hash of the whole row."""
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(batches))


def election_labels_merge(spark: SparkSession, source_dir: str, batches: int = 3) -> DataFrame:
    """Merge the ballot table into the label table batch by batch, then replay one batch."""
    table = LabelTable(spark, _root(spark, "labels_merge", source_dir))
    ballots = scan_table(spark, source_dir, "nominations")
    tagged = ballots.withColumn("_batch", batch_of(ballots, batches))
    order = list(range(batches)) + [0]   # the last step replays batch 0
    for batch_id in order:
        table.merge(tagged.where(F.col("_batch") == batch_id).drop("_batch"), batch_id)
    return catalog.write_table(table.current(), "election_labels_merged")


class CareerTable:
    """The labelled career table kept current from batches of all source tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rollups = {spec.name: BatchStore(spark, f"{root}/{spec.name}", partial_schema(spec), ordered=False)
                        for spec in C.ROLLUPS}
        self.labels = BatchStore(spark, f"{root}/labels", LABEL_PARTIAL, ordered=False)
        self.people = BatchStore(spark, f"{root}/people", T.StructType([
            T.StructField(C.KEY, T.StringType()), T.StructField("debut", T.StringType())]))
        schema = T.StructType([T.StructField(c, T.StringType() if c in (C.KEY, "debut", "inducted")
                                             else T.LongType()) for c in C.TABLE_COLUMNS])
        self.output = BatchStore(spark, f"{root}/table", schema)

    def merge(self, batch: dict[str, DataFrame], batch_id: int) -> None:
        """Apply one batch: ``batch`` maps raw table names to their new rows.

        Only nominees have a row in the table, so only their careers are summed.
        """
        for spec in C.ROLLUPS:
            parts = {name: batch[name] for name in spec.sources if name in batch}
            self.rollups[spec.name].write(
                rollup_partials(stack_sources(parts, spec.season_columns), spec) if parts
                else self.spark.createDataFrame([], partial_schema(spec)), batch_id)
        ballots = batch.get("nominations")
        self.labels.write(ballot_partials(ballots) if ballots is not None
                          else self.spark.createDataFrame([], LABEL_PARTIAL), batch_id)
        people = batch.get("people")
        self.people.write(people.select(C.KEY, "debut") if people is not None
                          else self.spark.createDataFrame([], "playerID string, debut string"), batch_id)
        stores = [*self.rollups.values(), self.labels, self.people]
        touched = reduce(DataFrame.unionByName, [store.batch(batch_id).select(C.KEY) for store in stores]).distinct()
        labels = labels_from_partials(self.labels.read().join(touched, C.KEY, "left_semi")).select(C.KEY, "inducted").persist()
        ids = labels.select(C.KEY)
        rollups = [rollup_from_partials(self.rollups[s.name].read().join(ids, C.KEY, "left_semi"), s)
                   for s in C.ROLLUPS]
        self.output.write(C.assemble_corrected(labels, *rollups, self.people.latest([C.KEY], ids)), batch_id)
        labels.unpersist()

    def current(self) -> DataFrame:
        return self.output.latest([C.KEY]).select(*C.TABLE_COLUMNS)


def career_feature_table_merge(spark: SparkSession, source_dir: str,
                               batches: int = 3) -> DataFrame:
    """Feed all nine tables in batches into the career table, then replay one batch."""
    table = CareerTable(spark, _root(spark, "career_merge", source_dir))
    tagged = {}
    for name in RAW_TABLES:
        df = scan_table(spark, source_dir, name)
        tagged[name] = df.withColumn("_batch", batch_of(df, batches))
    for batch_id in list(range(batches)) + [batches - 1]:
        rows = {name: df.where(F.col("_batch") == batch_id).drop("_batch")
                for name, df in tagged.items()}
        table.merge(rows, batch_id)
    return catalog.write_table(table.current(), "career_feature_table_merged")
