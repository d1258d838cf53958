"""Depth cross-validation and backtests: their laws, and trees stopped early against trees read at a depth."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from featuretree.operators.tree import grow_trees, predictions_by_depth
from featuretree.plans import history, prepare, validation

from .conftest import data_dir

SMALL = "sf0.001"


def test_reading_a_tree_at_a_depth_equals_stopping_there(spark):
    rows = [(i, [float(i * 7 % 50), float(i * 3 % 11)], float(i * i % 7 < 3), i % 3 > 0) for i in range(150)]
    df = spark.createDataFrame(rows, "rid int, x array<double>, y double, train boolean").withColumn("t", F.lit("a"))
    full = predictions_by_depth(grow_trees(df, ["t"], "rid", "x", "y", "gini", "train"), ["t"], "rid", (1, 3, 0)).collect()
    for depth in (1, 3, 0):
        stopped = grow_trees(df, ["t"], "rid", "x", "y", "gini", "train", max_depth=depth or None).predictions.collect()
        assert {r.rid: r.prediction for r in stopped} == {r.rid: r.prediction for r in full if r.max_depth == depth}


def test_depth_cross_validation_tests_every_player_once(spark):
    base = data_dir(SMALL)
    labels = {r.playerID: r.label for r in prepare.prepared_corrected(spark, base).collect()}
    scores = validation.tree_depth_cross_validation(spark, base).collect()
    predicted = spark.table("tree_depth_predictions").collect()
    assert len(scores) == 22 and len(predicted) == 22 * len(labels)
    assert all(labels[r.playerID] == r.label for r in predicted)
    for r in scores:
        own = [p for p in predicted if (p.criterion, p.max_depth) == (r.criterion, r.max_depth)]
        assert {p.playerID for p in own} == set(labels)
        assert r.tp == sum(p.label == p.prediction == 1 for p in own) and r.tp + r.fn == sum(labels.values())
        assert math.isclose(r.f1, 2 * r.tp / (2 * r.tp + r.fp + r.fn) if r.tp else 0)
    for criterion in ("gini", "entropy"):
        own = [r for r in scores if r.criterion == criterion]
        best = min(own, key=lambda r: (-r.f1, r.max_depth or 99))
        assert [r.max_depth for r in own if r.chosen] == [best.max_depth]
        root = spark.table(f"election_tree_{criterion}").where("node_id = 0").first()
        assert root.count_0 + root.count_1 == len(labels)


def test_backtest_trains_on_all_earlier_decades(spark):
    base = data_dir(SMALL)
    ballots = history.ballot_history_df(spark, base).collect()
    rows = sorted(history.ballot_backtest_by_decade(spark, base).collect())
    tests = {}
    for b in ballots:
        tests.setdefault(b.yearID // 10 * 10, []).append(b.elected)
    assert [r.decade for r in rows] == sorted(tests)[1:]
    train = len(tests[min(tests)])
    for r in rows:
        assert (r.train_rows, r.test_rows, r.elected) == (train, len(tests[r.decade]), sum(tests[r.decade]))
        assert r.hits <= min(r.elected, r.predicted)
        train += r.test_rows
    assert spark.table("ballot_backtest_predictions").count() == sum(r.test_rows for r in rows)


def test_later_seasons_change_no_earlier_ballot(spark, tmp_path):
    base = data_dir(SMALL)
    before = {(r.playerID, r.yearID): r for r in history.ballot_history_df(spark, base).collect()}
    cut = 1990
    for name in (*history.C.FACT_TABLES, "nominations", "people"):
        table = spark.read.parquet(f"{base}/{name}.parquet")
        (table if name == "people" else table.where(F.col("yearID") < cut)).write.parquet(str(tmp_path / f"{name}.parquet"))
    earlier = history.ballot_history_df(spark, str(tmp_path)).collect()
    assert len(earlier) == sum(year < cut for _, year in before) > 0
    assert all(before[r.playerID, r.yearID] == r for r in earlier)
