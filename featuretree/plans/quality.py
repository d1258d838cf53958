"""Data-quality checks run before the rollups.

* quarantines set aside fact and ballot rows whose player id is missing or
  unknown, with a reason, and let the clean rows go on;
* the duplicate report counts exactly repeated rows per table;
* the skew checks find players holding a large share of the fact rows, so
  that joins on the player id can be planned (the largest player holds about
  a tenth of the fielding rows);
* the debut parser classifies malformed date text instead of failing.

Only the distinct player ids of fact rows are compared with the player
register.  The rows then meet the unknown ids, which are few as a rule, so that
Spark need not move the rows.  Summaries are computed from aggregated rows,
never from a row-level join of a hot id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.functions.columns import q
from featuretree.operators.relational import counted_rows
from featuretree.plans import career as C
from featuretree.session import materialize
from featuretree.sources import catalog
from featuretree.sources.sql import sql_over
from featuretree.sources.tables import FACT_TABLES, scan_table

NULL_ID, UNKNOWN_ID, NEAR_MATCH = "null_id", "unknown_id", "near_match"


def register_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "people").select(C.KEY)


def split_by_register(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows whose id equals a register id, and the rest with a reason."""
    unknown = materialize(rows.select(C.KEY).where(F.col(C.KEY).isNotNull()).distinct().join(ids, C.KEY, "left_anti"),
                          "unknown-ids")
    marked = rows.join(unknown.withColumn("reason", F.lit(UNKNOWN_ID)), C.KEY, "left").withColumn(
        "reason", F.when(F.col(C.KEY).isNull(), F.lit(NULL_ID)).otherwise(F.col("reason")))
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def source_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine fact rows with a NULL or unknown player id; summary per (source, reason, id).

    All other rows of each source go to the table ``clean_<source>``.
    """
    ids = register_ids(spark, base_dir)
    rejected_all = None
    for name in FACT_TABLES:
        clean, rejected = split_by_register(scan_table(spark, base_dir, name), ids)
        catalog.write_table(clean, f"clean_{name}")
        rejected = rejected.select(F.lit(name).alias("source"), "reason",
                                   F.to_json(F.struct("*")).alias("row"), C.KEY)
        rejected_all = rejected if rejected_all is None else rejected_all.unionByName(rejected)
    stored = catalog.write_table(rejected_all, "quarantine_fact_rows")
    return stored.groupBy("source", "reason", C.KEY).agg(F.count(F.lit(1)).alias("rows"))


def normal_id(column: str) -> Column:
    """An id without white space around it, in lower case."""
    return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))


def near_register_ids(ids: DataFrame) -> DataFrame:
    """``(_norm, matched_id)``: for each normal form the smallest register id that has it."""
    return ids.groupBy(normal_id(C.KEY).alias("_norm")).agg(F.min(C.KEY).alias("matched_id"))


def nominations_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ballot rows without an exactly matching player id, with a reason.

    'near_match' means the id equals a register id once both are trimmed of
    surrounding white space and lower-cased; ``matched_id`` is then the
    smallest such register id.
    """
    ballots = scan_table(spark, base_dir, "nominations")
    ids = register_ids(spark, base_dir)
    clean, rejected = split_by_register(ballots, ids)
    tagged = (rejected.withColumn("_norm", normal_id(C.KEY))
              .join(near_register_ids(ids), "_norm", "left")
              .withColumn("reason", F.when(F.col(C.KEY).isNull(), F.lit(NULL_ID))
                          .when(F.col("matched_id").isNotNull(), F.lit(NEAR_MATCH))
                          .otherwise(F.lit(UNKNOWN_ID)))
              .withColumn("matched_id", F.when(F.col("reason") == NEAR_MATCH, F.col("matched_id")))
              .drop("_norm"))
    catalog.write_table(clean, "nominations_clean")
    stored = catalog.write_table(tagged, "quarantine_nominations")
    return stored.groupBy("reason", C.KEY, "category").agg(
        F.first("matched_id", ignorenulls=True).alias("matched_id"),
        F.count(F.lit(1)).alias("rows"))


def duplicate_stats(df: DataFrame, name: str) -> DataFrame:
    """rows, distinct rows, repeats and the largest number of identical copies.

    NULL is equal to NULL.
    """
    groups = counted_rows(df, "_copies")
    return groups.agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                      F.max("_copies").alias("max_copies")).select(
        F.lit(name).alias("table"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "distinct_rows", (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("repeated"),
        F.coalesce("max_copies", F.lit(1)).cast("long").alias("max_copies"))


def fact_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for name in FACT_TABLES + ("nominations",):
        part = duplicate_stats(scan_table(spark, base_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def outfield_double_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, career fielding games that the outfield split counts a second time.

    A split row restates an outfield row of the same player, season and stint.
    Games are summed per stint first, so the join meets one row per stint and
    a player with very many rows is spread over their seasons.
    """
    stint = [C.KEY, "yearID", "stint"]
    games = F.sum("G").alias("games")
    split = scan_table(spark, base_dir, "fielding_of_split").groupBy(*stint).agg(games)
    outfield = (scan_table(spark, base_dir, "fielding").where(F.col("Pos") == "OF")
                .select(*stint).distinct().withColumn("restated", F.lit(True)))
    per_player = split.join(outfield, stint, "left").groupBy(C.KEY).agg(
        F.sum(F.when(F.col("restated"), F.col("games"))).alias("restated_games"),
        F.sum(F.when(F.col("restated").isNull(), F.col("games"))).alias("split_only_games"))
    careers = C.career_rollup(spark, base_dir, C.FIELDING).select(C.KEY, "GFielding")
    restated = F.coalesce("restated_games", F.lit(0))
    return careers.join(per_player, careers[C.KEY].eqNullSafe(per_player[C.KEY]), "left").select(
        careers[C.KEY], "GFielding", restated.alias("restated_games"),
        F.coalesce("split_only_games", F.lit(0)).alias("split_only_games"),
        F.try_divide(restated.cast("double"), F.col("GFielding").cast("double")).alias("restated_share"))


def fielding_heavy_players_top10(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k players with most fielding rows and their share of all fielding rows.

    The top k is taken with a distributed top-k (per-partition candidates,
    then a merge of k rows each), not a global sort.
    """
    fielding = scan_table(spark, base_dir, "fielding").select(C.KEY)
    total = fielding.select(F.count(F.lit(1))).scalar()
    counts = (fielding.where(F.col(C.KEY).isNotNull()).groupBy(C.KEY)
              .agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col(C.KEY).asc()).limit(k)
    ranked = sql_over(f"SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, {q(C.KEY)}) AS INT) AS rank, "
                      f"{q(C.KEY)}, rows FROM {{top}}", top=top)
    return ranked.withColumn("share", F.col("rows") / total)


def fact_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """(source, playerID, yearID) of every fact row."""
    return C.all_seasons(spark, base_dir)


def heavy_players_approx(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Players holding at least ``min_share`` of all fact rows (NULL ids left out).

    Counts are exact: a grouped count with map-side combining costs one
    shuffle of at most one row per player and task, cheaper than the error
    analysis a sample would need; the estimate is therefore exact.
    """
    rows = fact_ids(spark, base_dir).where(F.col(C.KEY).isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(C.KEY).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.where(F.col("_rows") >= F.lit(min_share) * total)
            .select(C.KEY, (F.col("_rows") / total).alias("share_est")))


def season_roster_sizes_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct players per season (HyperLogLog++, 1% standard error) and exact row counts."""
    rows = fact_ids(spark, base_dir)
    return rows.groupBy("yearID").agg(
        F.approx_count_distinct(C.KEY, 0.01).cast("double").alias("players"),
        F.count(F.lit(1)).alias("rows"))


DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def people_debut_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debut text parsed to a date with a status: ok, repaired, empty, null or invalid."""
    people = C.people_debut(spark, base_dir)
    sql = f"""
    SELECT {q(C.KEY)}, debut_date, YEAR(debut_date) AS debut_year,
      CASE WHEN debut IS NULL THEN 'null'
           WHEN t = '' THEN 'empty'
           WHEN debut_date IS NOT NULL AND debut RLIKE '{DATE_ONLY}' THEN 'ok'
           WHEN debut_date IS NOT NULL THEN 'repaired'
           ELSE 'invalid' END AS status
    FROM (
      SELECT *, CASE WHEN t RLIKE '{DATE_ONLY}' OR t RLIKE '{DATE_TIME}'
                     THEN TRY_TO_DATE(SUBSTRING(t, 1, 10), 'yyyy-MM-dd') END AS debut_date
      FROM (SELECT {q(C.KEY)}, debut,
                   REGEXP_REPLACE(debut, '^\\\\s+|\\\\s+$', '') AS t FROM {{people}}))
    """
    return sql_over(sql, people=people)
