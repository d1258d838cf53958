"""Streaming jobs: career rollups, ballot ingest, fact validation, ballot counts.

Sources are read with Structured Streaming's file source (new Parquet files
landing in a folder).  Results are written through ``foreachBatch`` into
:class:`~featuretree.streaming.store.BatchStore` folders keyed by batch id,
which together with the stream checkpoint gives exactly-once results:
restarts neither lose nor double-count rows, and late rows for old seasons
simply update the same player or year.

Distinct counts (active seasons, nominees) cannot be kept by a streaming
aggregate, so each batch stores its per-(player, season) partial sums and
the affected players' rollups are recomputed from those partials.  The
partials are small: at most one row per player, season and batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuretree.operators.relational import stack_sources
from featuretree.operators.rollup import entity_rollup
from featuretree.plans import career as C
from featuretree.plans.quality import split_by_register
from featuretree.session import work_dir
from featuretree.sources.tables import FACT_TABLES, SCHEMAS, scan_table
from featuretree.streaming.store import BatchStore, run_available, stream_table


def _root(spark: SparkSession, name: str, source_dir: str) -> str:
    """State folder of one job reading one source folder (its checkpoint lives there)."""
    tag = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{name}-{tag}"


def partial_schema(spec: C.RollupSpec) -> T.StructType:
    return T.StructType([T.StructField(C.KEY, T.StringType()), T.StructField(C.PERIOD, T.IntegerType())]
                        + [T.StructField(f"_m{i}", T.LongType()) for i in range(len(spec.measures))])


def rollup_schema(spec: C.RollupSpec) -> T.StructType:
    return T.StructType([T.StructField(C.KEY, T.StringType())]
                        + [T.StructField(c, T.LongType()) for c in spec.career_columns[1:]])


def rollup_partials(rows: DataFrame, spec: C.RollupSpec) -> DataFrame:
    """Per (player, season) sums of one batch of season rows."""
    return rows.groupBy(C.KEY, C.PERIOD).agg(
        *[F.sum(src).cast("long").alias(f"_m{i}") for i, (src, _) in enumerate(spec.measures)])


def rollup_from_partials(partials: DataFrame, spec: C.RollupSpec) -> DataFrame:
    measures = [(f"_m{i}", out) for i, (_, out) in enumerate(spec.measures)]
    return entity_rollup(partials, C.KEY, C.PERIOD, measures, spec.years)


def rollup_stream(spark: SparkSession, source_dir: str, spec: C.RollupSpec,
                  name: str) -> DataFrame:
    """Keep the family's career rollups current from its streaming season rows."""
    root = _root(spark, name, source_dir)
    partials = BatchStore(spark, f"{root}/partials", partial_schema(spec))
    output = BatchStore(spark, f"{root}/output", rollup_schema(spec))
    streams = {src: stream_table(spark, source_dir, src, SCHEMAS[src]) for src in spec.sources}
    stacked = stack_sources(streams, spec.season_columns)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        part = rollup_partials(batch, spec).persist()
        partials.write(part, batch_id)
        touched = part.select(C.KEY).distinct()
        state = partials.read().join(touched, C.KEY, "left_semi")
        output.write(rollup_from_partials(state, spec), batch_id)
        part.unpersist()

    run_available(stacked.writeStream.foreachBatch(on_batch), f"{root}/checkpoint")
    return output.latest([C.KEY]).select(*spec.career_columns)


def career_rollups_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup_stream(spark, source_dir, C.BATTING, "batting_rollup_stream")


def fielding_rollup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup_stream(spark, source_dir, C.FIELDING, "fielding_rollup_stream")


def pitching_rollup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup_stream(spark, source_dir, C.PITCHING, "pitching_rollup_stream")


def nominations_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each distinct ballot row once; the seen rows live in the stream's state."""
    root = _root(spark, "nominations_ingest", source_dir)
    rows = stream_table(spark, source_dir, "nominations", SCHEMAS["nominations"])
    writer = (rows.dropDuplicates().writeStream.format("parquet")
              .option("path", f"{root}/table").outputMode("append"))
    run_available(writer, f"{root}/checkpoint")
    return spark.read.schema(SCHEMAS["nominations"]).parquet(f"{root}/table")


def fact_stream_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate streaming fact rows against the player register.

    Accepted rows go to a clean store per source, rejected rows with their
    reason to a quarantine store per source.  The register is a fixed lookup
    read by every batch.
    """
    root = _root(spark, "fact_quarantine", source_dir)
    ids = scan_table(spark, source_dir, "people").select(C.KEY)
    queries = []
    stores = {}
    for name in FACT_TABLES:
        schema = SCHEMAS[name]
        clean = BatchStore(spark, f"{root}/clean/{name}", schema)
        rejected = BatchStore(spark, f"{root}/quarantine/{name}",
                              T.StructType(schema.fields + [T.StructField("reason", T.StringType())]))
        stores[name] = (clean, rejected)

        def on_batch(batch: DataFrame, batch_id: int, clean=clean, rejected=rejected) -> None:
            ok, bad = split_by_register(batch, ids)
            clean.write(ok, batch_id)
            rejected.write(bad, batch_id)

        query = (stream_table(spark, source_dir, name, schema).writeStream
                 .foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint/{name}")
                 .trigger(availableNow=True).start())
        queries.append(query)
    for query in queries:
        query.awaitTermination()
    out = None
    for name, (clean, rejected) in stores.items():
        accepted = clean.read().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), F.lit(None).cast("string").alias("reason"), "rows")
        refused = rejected.read().groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), "reason", "rows")
        part = accepted.where(F.col("rows") > 0).unionByName(refused)
        out = part if out is None else out.unionByName(part)
    return out


def ballot_year_stream_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ballot year: Player ballot rows, elections and distinct nominees, kept current."""
    root = _root(spark, "ballot_year_counts", source_dir)
    counts = BatchStore(spark, f"{root}/counts", T.StructType([
        T.StructField("yearID", T.IntegerType()), T.StructField("ballot_rows", T.LongType()),
        T.StructField("elected_rows", T.LongType())]))
    pairs = BatchStore(spark, f"{root}/pairs", T.StructType([
        T.StructField("yearID", T.IntegerType()), T.StructField(C.KEY, T.StringType())]))
    output = BatchStore(spark, f"{root}/output", T.StructType([
        T.StructField("yearID", T.IntegerType()), T.StructField("ballot_rows", T.LongType()),
        T.StructField("elected_rows", T.LongType()), T.StructField("nominees", T.LongType())]))
    rows = stream_table(spark, source_dir, "nominations", SCHEMAS["nominations"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        player = batch.where(F.col("category") == F.lit(C.CATEGORY)).persist()
        counts.write(player.groupBy("yearID").agg(
            F.count(F.lit(1)).alias("ballot_rows"),
            F.count_if(F.col("inducted") == F.lit(C.POSITIVE)).alias("elected_rows")), batch_id)
        pairs.write(player.where(F.col(C.KEY).isNotNull()).select("yearID", C.KEY).distinct(),
                    batch_id)
        touched = player.select("yearID").distinct()
        totals = (counts.read().join(touched, "yearID", "left_semi").groupBy("yearID")
                  .agg(F.sum("ballot_rows").alias("ballot_rows"),
                       F.sum("elected_rows").alias("elected_rows")))
        nominees = (pairs.read().join(touched, "yearID", "left_semi").select("yearID", C.KEY)
                    .distinct().groupBy("yearID").agg(F.count(F.lit(1)).alias("nominees")))
        output.write(totals.join(nominees, "yearID", "left")
                     .fillna(0, ["nominees"]), batch_id)
        player.unpersist()

    run_available(rows.writeStream.foreachBatch(on_batch), f"{root}/checkpoint")
    return output.latest(["yearID"]).select("yearID", "ballot_rows", "elected_rows", "nominees")
