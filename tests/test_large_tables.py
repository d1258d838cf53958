"""Steps that must not move or hold more rows than they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from featuretree.operators import tree
from featuretree.operators.relational import counted_rows
from featuretree.plans import career as C
from featuretree.plans import league
from featuretree.plans.mending import mended_seasons
from featuretree.plans.quality import split_by_register
from featuretree.session import materialize
from featuretree.streaming.store import BatchStore


def test_rows_do_not_meet_the_register(spark):
    register = materialize(spark.createDataFrame([("a",), ("b",)], "playerID string"), "register")
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("x", 2), (None, 3), ("A", 4)], "playerID string, G int")
    clean, rejected = split_by_register(rows, register)
    assert sorted(map(tuple, clean.collect())) == [("a", 1), ("a", 1)]
    assert sorted(map(tuple, rejected.select("G", "reason").collect())) == [(2, "unknown_id"), (3, "null_id"), (4, "unknown_id")]
    assert not set(clean.inputFiles()) & set(register.inputFiles())


def test_rows_are_counted_in_many_tasks(spark):
    rows = [(1, None, 0.0), (1, None, -0.0), (1, "a", float("nan")), (1, "a", float("nan")), (1, "A", None), (2, "a", 1.5)]
    found = counted_rows(spark.createDataFrame(rows, "k int, `s.t` string, x double"), "n", rows_per_task=2)
    assert sorted(r.n for r in found.collect()) == [1, 1, 2, 2]
    assert found.columns == ["k", "s.t", "x", "n"]


def test_season_rows_move_once_to_be_mended(spark):
    rows = spark.createDataFrame(
        [("a", 1990, 1, 5, "x"), ("a", 1990, 1, 5, "x"), ("a", 1990, 1, 5, None), ("a", 1990, 1, 5, None), ("a", 1990, 2, None, "x"),
         ("a", None, 1, 1, "x"), ("u", 1990, 1, 7, "x"), (None, 1990, 1, 3, "x"), (None, 1990, 1, 3, "x")],
        "playerID string, yearID int, stint int, G int, note string")
    unknown = materialize(spark.createDataFrame([("u",)], "playerID string"), "unknown")
    stints = materialize(spark.createDataFrame([("a", 1990, 2), ("u", 1990, 1)], "playerID string, yearID int, stint int"), "stints")
    sums = mended_seasons(rows, ["G"], unknown)
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    columns = [C.KEY, C.PERIOD, "_reason", "G", "_rows", "_again"]
    others = {("a", None, None, 1, 1, 0), ("u", 1990, "unknown_id", 7, 1, 0), (None, 1990, "unknown_id", 3, 1, 1)}
    assert {tuple(r) for r in sums.select(columns).collect()} == others | {("a", 1990, None, 10, 3, 2)}
    assert {tuple(r) for r in mended_seasons(rows, ["G"], unknown, stints).select(columns).collect()} == others | {
        ("a", 1990, None, 10, 2, 2), ("a", 1990, "restated_outfield", None, 1, 0)}


def test_league_seasons_are_summed_where_their_rows_were_counted(spark, monkeypatch):
    monkeypatch.setattr(league, "ROWS_PER_TASK", 2)
    rows = spark.createDataFrame(
        [("a", 1990, "AL", 5, 0.5), ("a", 1990, "AL", 5, 0.5), ("a", 1990, "AL", 5, None), ("a", 1990, "NL", None, None),
         ("b", None, None, 1, 0.0), ("b", None, None, 1, -0.0)], "playerID string, yearID int, lgID string, W int, ERA double")
    sums = league.season_values(rows, {"W": "W"})
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in sums.collect()} == {("a", 1990, "AL", 10), ("a", 1990, "NL", None), ("b", None, None, 1)}


def test_top_seasons_are_found_without_sorting_all_players(spark):
    seasons = [("a", 1990, "AL", 9), ("b", 1990, "AL", 7), ("c", 1990, "AL", 7), ("d", 1990, "AL", 6), ("a", 1990, "NL", 1),
               ("b", 1990, "NL", 0), ("c", 1990, "NL", None), ("a", None, "AL", 2), ("b", 1990, None, 50)]
    values = spark.createDataFrame([(p, y, lg, "HR", v) for p, y, lg, v in seasons],
                                   "playerID string, yearID int, lgID string, measure string, value long")
    top = league.top_seasons(values, 2)
    assert "Window" not in top._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.playerID, r.lgID, r.value) for r in top.collect()) == [
        ("a", "AL", 2), ("a", "AL", 9), ("a", "NL", 1), ("b", "AL", 7), ("c", "AL", 7)]


def test_latest_rows_of_some_keys(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "store"), spark.createDataFrame([], "k string, v int").schema)
    for batch, value in ((1, 10), (0, 20)):
        store.write(spark.createDataFrame([("a", value), ("b", value)], "k string, v int"), batch)
    some = spark.range(1).select(F.lit("a").alias("k"))
    assert [tuple(r) for r in store.latest(["k"], some).collect()] == [("a", 20)]
    assert store.batch(1).select("v").distinct().collect()[0].v == 10


def test_a_tree_of_a_million_rows_costs_no_jobs_for_each_level(spark, monkeypatch):
    def level(*args):
        raise AssertionError("the tree was grown level by level")

    monkeypatch.setattr(tree, "_level_nodes", level)
    x = F.array((F.col("id") % 8).cast("double"))
    rows = spark.range(1_100_000).select("id", F.lit(1).alias("tree"), x.alias("x"), (F.col("id") % 8 > 4).cast("int").alias("y"))
    grown = tree.grow_trees(rows, ["tree"], "id", "x", "y", "gini")
    nodes = {r.path: (r.count_0, r.count_1, r.threshold) for r in grown.nodes.collect()}
    assert nodes == {"": (687_500, 412_500, 4.5), "L": (687_500, 0, None), "R": (0, 412_500, None)}


def test_few_distinct_values_are_not_cut_into_ranges(spark, monkeypatch):
    def ranges(*args):
        raise AssertionError("all rows were compared with the limits of value ranges")

    monkeypatch.setattr(tree, "with_value_ranges", ranges)
    rows = spark.range(60).selectExpr("id", "1 AS tree", "ARRAY(CAST(id % 3 AS DOUBLE)) AS x", "CAST(id % 3 > 1 AS INT) AS y")
    grown = tree.grow_trees(rows, ["tree"], "id", "x", "y", "gini", large_node=50)
    nodes = {r.path: (r.count_0, r.count_1, r.threshold) for r in grown.nodes.collect()}
    assert nodes == {"": (40, 20, 1.5), "L": (40, 0, None), "R": (0, 20, None)}
