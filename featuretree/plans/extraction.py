"""Extraction jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the raw tables as ``<name>.parquet``.
Jobs that must leave a table or file behind write into the shared work
folder (see :mod:`featuretree.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.operators.labels import never_positive_pairs, positive_rows
from featuretree.plans import career as C
from featuretree.sources import catalog
from featuretree.sources.feature_csv import read_feature_csv, write_feature_csv
from featuretree.sources.tables import RAW_TABLES, scan_table
from featuretree.sources.versions import write_version


# ---------------------------------------------------------------- loading

def raw_tables_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the nine raw tables with declared schemas into tables; report row counts.

    Each table is validated against its declared schema (a mismatch fails the
    job), written once in overwrite mode, and counted from the written table.
    """
    counts = None
    for name in RAW_TABLES:
        loaded = catalog.write_table(scan_table(spark, base_dir, name), f"raw_{name}")
        part = loaded.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# ---------------------------------------------------------------- stacking and rollups

def batting_seasons_stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.seasons_stacked(spark, base_dir, C.BATTING)


def fielding_seasons_stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.seasons_stacked(spark, base_dir, C.FIELDING)


def pitching_seasons_stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.seasons_stacked(spark, base_dir, C.PITCHING)


def batting_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.career_rollup(spark, base_dir, C.BATTING)


def fielding_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.career_rollup(spark, base_dir, C.FIELDING)


def pitching_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.career_rollup(spark, base_dir, C.PITCHING)


def career_span_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.career_span(spark, base_dir)


def batting_rollup_staged(spark: SparkSession, base_dir: str, runs: int = 2) -> DataFrame:
    """Staged batting rollup: create stage, append postseason by position, roll up, drop.

    The job is re-runnable: the stage and the output are dropped if they exist
    before anything is created, so running it ``runs`` times leaves the same
    table as running it once.
    """
    stage, output = "batting_stage", "batting_rollup_table"
    columns = C.BATTING.season_columns
    for _ in range(runs):
        catalog.drop_table(spark, stage)
        catalog.drop_table(spark, output)
        catalog.write_table(scan_table(spark, base_dir, "batting").select(columns), stage)
        post = scan_table(spark, base_dir, "batting_post").select(columns)
        catalog.append_by_position(post, stage)
        catalog.write_table(C.rollup_from_stacked(spark.table(stage), C.BATTING), output)
        catalog.drop_table(spark, stage)
    return spark.table(output)


# ---------------------------------------------------------------- labels

def player_ballots(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.player_ballots_df(spark, base_dir).select(C.KEY, "yearID", "inducted")


def elected_ballot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return positive_rows(C.player_ballots_df(spark, base_dir), C.KEY, "inducted", C.POSITIVE)


def nominated_never_elected(spark: SparkSession, base_dir: str) -> DataFrame:
    return never_positive_pairs(C.player_ballots_df(spark, base_dir), C.KEY, "inducted",
                                C.POSITIVE)


def nominated_never_elected_null_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    return never_positive_pairs(C.player_ballots_df(spark, base_dir), C.KEY, "inducted",
                                C.POSITIVE, null_safe=True)


def distinct_ballot_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return (C.player_ballots_df(spark, base_dir).groupBy(C.KEY, "inducted")
            .agg(F.count(F.lit(1)).alias("rows")))


def election_labels_faithful(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.election_labels_faithful_df(spark, base_dir)


def election_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.election_labels_df(spark, base_dir)


def elected_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, positives and percent positive of the faithful label rows."""
    labels = C.election_labels_faithful_df(spark, base_dir)
    agg = labels.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("inducted") == F.lit(C.POSITIVE)).alias("positives"))
    return agg.select("rows", "positives",
                      (F.col("positives") * F.lit(100.0) / F.col("rows")).alias("positive_pct"))


# ---------------------------------------------------------------- joins

def fielding_pitching_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    field = C.career_rollup(spark, base_dir, C.FIELDING).select(C.KEY, "yearsActiveFielding",
                                                                "GFielding")
    pitch = C.career_rollup(spark, base_dir, C.PITCHING).select(
        F.col(C.KEY).alias("pitching_id"), "yearsActivePitching", "GPitching")
    return field.join(pitch, field[C.KEY] == pitch["pitching_id"], "left")


def debut_conjunctive_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debut attached to each fielder only when pitching and batting also matched people."""
    pitchers, batters = (C.career_rollup(spark, base_dir, spec).select(C.KEY) for spec in (C.PITCHING, C.BATTING))
    known = C.people_debut(spark, base_dir).join(pitchers, C.KEY, "left_semi").join(batters, C.KEY, "left_semi")
    return C.career_rollup(spark, base_dir, C.FIELDING).select(C.KEY).join(known, C.KEY, "left")


def features_right_join_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    field = C.career_rollup(spark, base_dir, C.FIELDING).select(
        F.col(C.KEY).alias("fielding_id"), "yearsActiveFielding")
    labels = C.election_labels_faithful_df(spark, base_dir).select(
        F.col(C.KEY).alias("label_id"), "inducted")
    return (field.join(labels, field["fielding_id"] == labels["label_id"], "right")
            .select("label_id", "inducted", "fielding_id", "yearsActiveFielding"))


# ---------------------------------------------------------------- feature tables

def career_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corrected labelled career table, written as a table (replacing earlier runs)."""
    return catalog.write_table(C.career_feature_table_df(spark, base_dir), "career_feature_table")


STAGES = ("batting_rollup", "fielding_rollup", "pitching_rollup", "labels", "feature_table")


def extract_stages(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Materialise every stage of the original extraction as a table.

    Each rerun replaces the stage tables; the feature table is built from the
    written stages, so every stage is computed once.
    """
    stage = {
        "batting_rollup": catalog.write_table(C.career_rollup(spark, base_dir, C.BATTING),
                                              "extract_batting_rollup"),
        "fielding_rollup": catalog.write_table(C.career_rollup(spark, base_dir, C.FIELDING),
                                               "extract_fielding_rollup"),
        "pitching_rollup": catalog.write_table(C.career_rollup(spark, base_dir, C.PITCHING),
                                               "extract_pitching_rollup"),
        "labels": catalog.write_table(C.election_labels_faithful_df(spark, base_dir),
                                      "extract_labels"),
    }
    stage["feature_table"] = catalog.write_table(
        C.assemble_faithful(stage["labels"], stage["batting_rollup"], stage["fielding_rollup"],
                            stage["pitching_rollup"], C.people_debut(spark, base_dir)),
        "extract_feature_table")
    return stage


def describe_stages(spark: SparkSession) -> DataFrame:
    out = None
    for name in STAGES:
        part = catalog.describe_table(spark, f"extract_{name}").select(
            F.lit(name).alias("stage"), "position", "column_name", "data_type")
        out = part if out is None else out.unionByName(part)
    return out


def describe_feature_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    extract_stages(spark, base_dir)
    return describe_stages(spark)


def export_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, str]:
    """The original extraction: stages as tables, stage schemas, then the CSV export.

    Returns the exported table (read back from its stage table) and the CSV folder.
    """
    stages = extract_stages(spark, base_dir)
    catalog.write_table(describe_stages(spark), "extract_stage_schemas")
    path = write_version(spark, "exports/career_features_csv",
                         lambda new: write_feature_csv(stages["feature_table"], new))
    return stages["feature_table"], path


def career_feature_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the original extraction with its CSV export and return the exported table."""
    return export_features(spark, base_dir)[0]


def feature_csv_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the original career table as CSV and read the file back as text."""
    return read_feature_csv(spark, export_features(spark, base_dir)[1])
