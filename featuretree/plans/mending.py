"""The labelled career table from mended sources.

The audits in :mod:`featuretree.plans.quality` report repeated rows, ids that
the register doesn't know, outfield games that two tables count, and malformed
debut dates.  Here the same faults are put right before the careers are summed,
and a log says how many rows of each source were dropped or changed, and why.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.functions.columns import q
from featuretree.operators.relational import copies_counted, stack_sources
from featuretree.plans import career as C
from featuretree.plans.quality import UNKNOWN_ID, near_register_ids, normal_id, people_debut_clean, register_ids
from featuretree.session import ScratchTables
from featuretree.sources import catalog
from featuretree.sources.tables import scan_table

SPLIT = "fielding_of_split"
REPEATED, RESTATED, REKEYED, RESPELT = "repeated", "restated_outfield", "id_corrected", "outcome_respelt"
LOG_TABLE = "mended_career_log"


def counted_rows(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The distinct rows, with the number of times each occurs in ``_copies``.

    Rows dealt to tasks ``by`` some of their columns need not move again to be grouped by them.
    """
    if by is not None:
        return copies_counted(rows.repartition(*by), "_copies")
    return rows.groupBy(*(F.col(q(c)) for c in rows.columns)).agg(F.count("*").alias("_copies"))


def mended_seasons(rows: DataFrame, measures: list[str], unknown: DataFrame, restated: DataFrame | None = None) -> DataFrame:
    """Sums by player and season of the distinct rows, apart for each reason to drop rows.

    ``_reason`` is NULL for rows that count.  ``_rows`` is how many distinct
    rows a sum holds, ``_again`` how many repeats were left out.  ``unknown``
    holds the ids that the register lacks, ``restated`` the stints whose games
    another table counts already.
    """
    season = [C.KEY, C.PERIOD]
    marked = counted_rows(rows, season)
    restates = F.lit(False)
    if restated is not None:
        marked = marked.join(restated.withColumn("_restated", F.lit(True)), restated.columns, "left")
        restates = F.col("_restated").isNotNull()
    sums = marked.groupBy(*season, restates.alias("_restates")).agg(
        *(F.sum(m).alias(m) for m in measures), F.count("*").alias("_rows"), F.sum(F.col("_copies") - 1).alias("_again"))
    reason = F.when(F.col(C.KEY).isNull() | F.col("_unknown"), UNKNOWN_ID).when(F.col("_restates"), RESTATED)
    return (sums.join(unknown.withColumn("_unknown", F.lit(True)), C.KEY, "left")
            .withColumn("_reason", reason).drop("_unknown", "_restates"))


def mended_ballots(ballots: DataFrame, ids: DataFrame) -> DataFrame:
    """The distinct ballots with the ``_id`` they are meant for, NULL if unknown, and ``_outcome`` in one spelling."""
    known = ids.select(F.col(C.KEY).alias("_exact"))
    rows = counted_rows(ballots)
    return (rows.join(known, rows[C.KEY] == F.col("_exact"), "left").withColumn("_norm", normal_id(C.KEY))
            .join(near_register_ids(ids), "_norm", "left").withColumn("_id", F.coalesce("_exact", "matched_id"))
            .withColumn("_outcome", F.upper(F.regexp_replace("inducted", r"^\s+|\s+$", ""))))


def _log(rows: DataFrame, source: str, reasons: dict[str, Column]) -> DataFrame:
    """``(source, reason, rows)`` from one aggregate over ``rows``."""
    sums = rows.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(reason) for reason, n in reasons.items()))
    return sums.unpivot([], list(reasons), "reason", "rows").where("rows > 0").select(F.lit(source).alias("source"), "reason", "rows")


def mended_career_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per player with a Player ballot, from mended sources, written as a table.

    What was dropped or changed goes to the table ``mended_career_log``.
    """
    ids = register_ids(spark, base_dir).distinct()
    stint = [C.KEY, C.PERIOD, "stint"]
    outfield = scan_table(spark, base_dir, "fielding").where(F.col("Pos") == "OF").select(*stint).distinct()
    with ScratchTables(spark) as scratch:
        ballots = scratch.store(mended_ballots(scan_table(spark, base_dir, "nominations"), ids), "mended-ballots")
        player = F.col("category") == C.CATEGORY
        labels = scratch.store(ballots.where(player & F.col("_id").isNotNull()).groupBy(F.col("_id").alias(C.KEY)).agg(
            F.when(F.max(F.col("_outcome").eqNullSafe(C.POSITIVE)), C.POSITIVE).otherwise("N").alias("inducted")), "mended-labels")
        one, kept = F.lit(1), player & F.col("_id").isNotNull()
        logs = [_log(ballots, "nominations", {
            REPEATED: F.col("_copies") - 1, UNKNOWN_ID: F.when(player & F.col("_id").isNull(), one),
            REKEYED: F.when(kept & F.col("_exact").isNull(), one),
            RESPELT: F.when(kept & (F.col("_outcome") != F.col("inducted")), one)})]
        unknown = scratch.store(C.all_seasons(spark, base_dir).select(C.KEY).where(F.col(C.KEY).isNotNull()).distinct()
                                .join(ids, C.KEY, "left_anti"), "unknown-ids")
        careers = []
        for spec in C.ROLLUPS:
            seasons = {}
            for name in spec.sources:
                rows = scan_table(spark, base_dir, name)
                measures = [m for m, _ in spec.measures if m in rows.columns]
                seasons[name] = scratch.store(
                    mended_seasons(rows, measures, unknown, outfield if name == SPLIT else None), f"mended-{name}")
                logs.append(_log(seasons[name], name, {REPEATED: F.col("_again"), **{
                    reason: F.when(F.col("_reason") == reason, F.col("_rows")) for reason in (UNKNOWN_ID, RESTATED)}}))
            usable = {name: rows.where(F.col("_reason").isNull()).join(labels.select(C.KEY), C.KEY, "left_semi")
                      for name, rows in seasons.items()}
            careers.append(C.rollup_from_stacked(stack_sources(usable, spec.season_columns), spec))
        debuts = scratch.store(people_debut_clean(spark, base_dir).distinct(), "mended-debuts")
        logs.append(_log(debuts, "people", {f"debut_{status}": F.when(F.col("status") == status, one)
                                            for status in ("repaired", "invalid")}))
        table = C.assemble_corrected(labels, *careers, debuts.select(C.KEY, F.col("debut_date").alias("debut")))
        catalog.write_table(reduce(DataFrame.unionByName, logs), LOG_TABLE)
        return catalog.write_table(table.withColumnRenamed("debut", "debut_date"), "mended_career_table")
