"""Forecasting election for players who were never on a ballot, from a saved tree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.functions.columns import q
from featuretree.operators.selection import chi2_scores, rank_features
from featuretree.operators.tree import grow_trees, node_table, score_rows
from featuretree.plans import career as C
from featuretree.plans.prepare import LABEL, PREPARED_FEATURES, prepare_rows, prepared_corrected
from featuretree.session import materialize
from featuretree.sources import catalog

TREE_TABLE = "election_tree"


def unnominated_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared features of every registered player without a Player ballot."""
    debut = (C.people_debut(spark, base_dir).where(F.col(C.KEY).isNotNull())
             .groupBy(C.KEY).agg(F.max("debut").alias("debut")))
    waiting = debut.join(C.player_ballots_df(spark, base_dir).select(C.KEY), C.KEY, "left_anti")
    unlabelled = waiting.select(C.KEY, F.lit(None).cast("string").alias("inducted"))
    rollups = [C.career_rollup(spark, base_dir, spec) for spec in C.ROLLUPS]
    return prepare_rows(C.assemble_corrected(unlabelled, *rollups, waiting)).drop(LABEL)


def fit_tree(rows: DataFrame, criterion: str = "gini", k: int = 10, max_depth: int | None = None,
             features: Sequence[str] = PREPARED_FEATURES) -> DataFrame:
    """Node rows of a tree on all stored ``rows``, with the ``k`` features that score best there."""
    best = rank_features(chi2_scores(rows, features, LABEL), k).collect()
    names = [c for c in features if c in {r.feature for r in best}]
    tree = F.lit("election").alias("tree")
    grown = grow_trees(rows.select(tree, C.KEY, F.array(*map(q, names)).alias("x"), LABEL),
                       ["tree"], C.KEY, "x", LABEL, criterion, max_depth=max_depth)
    listed = rows.sparkSession.range(1).select(tree, F.array(*map(F.lit, names)).alias("feature_names"))
    return node_table(grown.nodes, ["tree"], listed).drop("tree")


def train_election_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grow a Gini tree on all labelled players and save its nodes as ``election_tree``."""
    rows = materialize(prepared_corrected(spark, base_dir), "forecast-training")
    return catalog.write_table(fit_tree(rows), TREE_TABLE)


def unnominated_player_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction and leaf of every player never nominated, written as a table."""
    tree = train_election_tree(spark, base_dir)
    scored = score_rows(tree, unnominated_players(spark, base_dir), C.KEY, PREPARED_FEATURES)
    return catalog.write_table(scored.select(C.KEY, "prediction", "node_id"),
                               "unnominated_player_forecast")
