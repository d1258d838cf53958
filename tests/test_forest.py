"""The election forest: its laws, its trees and the area under the curve."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featuretree.operators.tree import grow_trees
from featuretree.plans import career as C
from featuretree.plans.prepare import PREPARED_FEATURES


def players(spark, n=60):
    """Made-up careers: the first feature mostly decides the election, the second repeats it, the third is noise."""
    rows = [(f"p{i:03}", *[float(i), float(i), float(i * 7 % 11)], *[0.0] * (len(PREPARED_FEATURES) - 3),
             float(i > 40 or i == 5)) for i in range(n)]
    return spark.createDataFrame(rows, f"playerID string, {', '.join(f'{c} double' for c in PREPARED_FEATURES)}, label double")


def test_weights_stand_for_repeated_rows(spark):
    rows = spark.createDataFrame([(f"r{i}", [float(i % 7), float(i % 4)], float(i % 3 == 0), i % 3 + 1) for i in range(24)],
                                 "id string, x array<double>, y double, times int").withColumn("tree", F.lit(1))
    copies = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
    weighted = grow_trees(rows, ["tree"], "id", "x", "y", "gini", weight_col="times").nodes
    repeated = grow_trees(copies, ["tree"], "id", "x", "y", "gini").nodes
    assert sorted(map(tuple, weighted.fillna(-1).collect())) == sorted(map(tuple, repeated.fillna(-1).collect()))


@pytest.mark.parametrize("random_features", [None, 2])
def test_nodes_finished_in_one_task_are_split_as_by_many(spark, random_features):
    rows = [(t, i, [float(i * 37 % 101), float(i * i % 13), 2.0, float(i * 37 % 101)], float(i * 7 % 11 < 4), i % 3 + 1 if (i + t) % 5 else None)
            for t in (1, 2) for i in range(60)]
    df = spark.createDataFrame(rows, "t int, rid int, x array<double>, y double, times int").withColumn("train", F.col("times").isNotNull())
    found = []
    for values in (4 * 12, 10**6):   # the first has nodes of both kinds
        grown = grow_trees(df, ["t"], "rid", "x", "y", "gini", "train", max_depth=6, weight_col="times",
                           random_features=random_features, seed=3, subtree_values=values)
        found.append([sorted(map(str, part.select(sorted(part.columns)).collect())) for part in (grown.nodes, grown.predictions)])
    assert found[0] == found[1] and len(found[0][0]) > 20 and len(found[0][1]) == 24


def test_trees_of_small_nodes_take_few_jobs(spark):
    """A deep tree must not cost jobs for every level."""
    df = spark.createDataFrame([(i, [float(i)], float(i % 2)) for i in range(40)], "rid int, x array<double>, y double").withColumn("t", F.lit(1))
    spark.sparkContext.setJobGroup("deep-tree", "a tree of 40 levels")
    grow_trees(df, ["t"], "rid", "x", "y", "gini")
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("deep-tree"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs < 40
