"""Nominees with similar careers, to explain or challenge a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.functions.columns import q
from featuretree.operators.neighbours import nearest_neighbours
from featuretree.plans import career as C
from featuretree.plans.prepare import LABEL, prepared_corrected
from featuretree.session import materialize


def comparable_players(players: DataFrame, k: int = 10) -> DataFrame:
    """``(playerID, rank, comparable_id, distance, comparable_label)`` over the career features of prepared players.

    Every feature counts by its standard deviations, those without spread not at all.
    """
    spread = players.agg(*(F.stddev_pop(q(c)).alias(c) for c in C.FEATURES)).first()
    used = [c for c in C.FEATURES if spread[c]]
    vectors = players.select(C.KEY, F.array(*(F.col(q(c)) for c in used)).cast("array<double>").alias("career"))
    found = nearest_neighbours(vectors, C.KEY, "career", k, [1 / spread[c] for c in used])
    labels = players.select(F.col(C.KEY).alias("other"), F.col(LABEL).alias("comparable_label"))
    return found.join(labels, "other").select(C.KEY, "rank", F.col("other").alias("comparable_id"), "distance", "comparable_label")


def comparable_nominees(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nominees most like each nominee, and whether they were elected."""
    return comparable_players(materialize(prepared_corrected(spark, base_dir), "labelled-players"))
