"""Career feature extraction over the season tables.

Three families of season tables (batting, fielding, pitching; regular season,
postseason and, for fielding, the outfield split) are stacked and rolled up to
one row per player.  Ballot history gives each nominated player an elected
(``Y``) or not elected (``N``) label.  The rollups, the player's debut date
and the label make the labelled career table the classifiers train on.

Two forms of the table exist:

* the corrected table (:func:`career_feature_table_df`): one row per labelled
  player, every part joined on the player id alone;
* the original extraction (:func:`assemble_faithful`), kept for
  parity with earlier results: it hangs every join off the fielding rollup,
  takes the id from the batting rollup, attaches the debut only when all three
  rollups matched, and resolves labels with repeats and ``NOT IN``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.operators.labels import category_rows, resolve_labels, resolve_labels_faithful
from featuretree.operators.relational import stack_sources
from featuretree.operators.rollup import entity_rollup, period_span
from featuretree.sources.tables import FACT_TABLES, scan_table

KEY = "playerID"
PERIOD = "yearID"
CATEGORY = "Player"
POSITIVE = "Y"


@dataclass(frozen=True)
class RollupSpec:
    """A family of season tables and how it rolls up per player."""
    name: str
    sources: tuple[str, ...]
    measures: tuple[tuple[str, str], ...]   # (season column, career column)
    years: str

    @property
    def season_columns(self) -> list[str]:
        return [KEY, PERIOD] + [m for m, _ in self.measures]

    @property
    def career_columns(self) -> list[str]:
        return [KEY, self.years] + [out for _, out in self.measures]


BATTING = RollupSpec(
    "batting", ("batting", "batting_post"),
    (("G", "GBatting"), ("AB", "AB"), ("R", "R"), ("H", "H"), ("X2B", "X2B"), ("X3B", "X3B"),
     ("HR", "HR"), ("RBI", "RBI"), ("SO", "SO")),
    "yearsActiveBatting")
FIELDING = RollupSpec(
    "fielding", ("fielding", "fielding_of_split", "fielding_post"),
    (("G", "GFielding"), ("PO", "PO"), ("A", "A"), ("E", "E"), ("DP", "DP"), ("PB", "PB"),
     ("SB", "SB"), ("CS", "CS")),
    "yearsActiveFielding")
PITCHING = RollupSpec(
    "pitching", ("pitching", "pitching_post"),
    (("W", "W"), ("L", "L"), ("G", "GPitching"), ("SHO", "SHO"), ("SV", "SV"),
     ("IPOuts", "IPOuts"), ("H", "HA"), ("ER", "ER"), ("HR", "HRA"), ("BB", "BB"),
     ("SO", "SOF"), ("BFP", "BFP")),
    "yearsActivePitching")
ROLLUPS = (BATTING, FIELDING, PITCHING)

# The career features in table order, then the debut date and the label.
FEATURES = [c for spec in ROLLUPS for c in spec.career_columns[1:]]
TABLE_COLUMNS = [KEY] + FEATURES + ["debut", "inducted"]


# ---------------------------------------------------------------- stacking

def seasons_stacked(spark: SparkSession, base_dir: str, spec: RollupSpec,
                    source_col: str | None = "source") -> DataFrame:
    """The season rows of one family on the columns its rollup needs."""
    sources = {name: scan_table(spark, base_dir, name) for name in spec.sources}
    return stack_sources(sources, spec.season_columns, source_col)


def rollup_from_stacked(stacked: DataFrame, spec: RollupSpec) -> DataFrame:
    return entity_rollup(stacked, KEY, PERIOD, spec.measures, spec.years)


def career_rollup(spark: SparkSession, base_dir: str, spec: RollupSpec,
                  only: DataFrame | None = None) -> DataFrame:
    """One row per player id present in the family's tables (orphans included).

    With ``only``, a table of players, the season rows of all others go before the rollup.
    """
    seasons = seasons_stacked(spark, base_dir, spec, None)
    if only is not None:
        seasons = seasons.join(only.select(KEY), KEY, "left_semi")
    return rollup_from_stacked(seasons, spec)


# ---------------------------------------------------------------- labels

def player_ballots_df(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ballot rows of the Player category (exact match)."""
    return category_rows(scan_table(spark, base_dir, "nominations"), "category", CATEGORY)


def election_labels_df(spark: SparkSession, base_dir: str) -> DataFrame:
    """One Y/N label per nominated player: Y when any Player ballot elected them."""
    return resolve_labels(player_ballots_df(spark, base_dir), KEY, "inducted", POSITIVE)


def election_labels_faithful_df(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_labels_faithful(player_ballots_df(spark, base_dir), KEY, "inducted", POSITIVE)


def people_debut(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "people").select(KEY, "debut")


# ---------------------------------------------------------------- feature tables

def assemble_corrected(labels: DataFrame, batting: DataFrame, fielding: DataFrame,
                       pitching: DataFrame, debut: DataFrame) -> DataFrame:
    """Attach every part to the labels on the player id alone (left joins).

    All inputs are per-player aggregates hash-partitioned on the id, so the
    joins line up without reshuffling the facts; no side is forced to
    broadcast because every side grows with the data.
    """
    out = labels
    for part in (batting, fielding, pitching, debut):
        out = out.join(part, KEY, "left")
    return out.select(TABLE_COLUMNS)


def career_feature_table_df(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only about one player in a hundred is nominated, so the others' seasons are left out first."""
    labels = election_labels_df(spark, base_dir)
    rollups = [career_rollup(spark, base_dir, spec, only=labels) for spec in ROLLUPS]
    return assemble_corrected(labels, *rollups, people_debut(spark, base_dir))


def assemble_faithful(labels: DataFrame, batting: DataFrame, fielding: DataFrame,
                      pitching: DataFrame, debut: DataFrame) -> DataFrame:
    """One row per label row, with the gaps that the original extraction leaves.

    Players without a fielding rollup have no features at all, the id is null
    without a batting rollup, and the debut date needs all three rollups.
    """
    rows = labels.withColumnRenamed(KEY, "_player")
    parts = {"fielding": fielding, "pitching": pitching, "batting": batting}
    for name, part in parts.items():
        packed = part.select(F.col(KEY).alias("_player"), F.struct("*").alias(name))
        rows = rows.join(packed, "_player", "left")
        if name == "fielding":  # from here on only fielders can match
            rows = rows.withColumn("_player", F.col("fielding")[KEY])
    complete = F.col("pitching").isNotNull() & F.col("batting").isNotNull()
    rows = (rows.withColumn("_player", F.when(complete, F.col("_player")))
            .join(debut.withColumnRenamed(KEY, "_player"), "_player", "left"))
    features = [F.col(spec.name)[c].alias(c) for spec in ROLLUPS for c in spec.career_columns[1:]]
    return rows.select(F.col("batting")[KEY].alias(KEY), *features, "debut", "inducted")


# ---------------------------------------------------------------- other views

def all_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(source, playerID, yearID)`` of every row of the seven fact tables."""
    sources = {name: scan_table(spark, base_dir, name) for name in FACT_TABLES}
    return stack_sources(sources, [KEY, PERIOD], "source")


def career_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return period_span(all_seasons(spark, base_dir), KEY, PERIOD)

