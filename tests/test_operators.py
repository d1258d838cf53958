"""Operator tests on small hand-built rows, including odd rows (NULLs, repeats)."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from featuretree.plans import career
from featuretree.operators.labels import resolve_labels, resolve_labels_faithful
from featuretree.operators.metrics import (binary_metrics, classification_report,
                                           confusion_matrix)
from featuretree.operators.ordering import global_row_number
from featuretree.operators.relational import not_in, stack_sources
from featuretree.operators.rollup import entity_rollup
from featuretree.operators.selection import chi2_scores, rank_features, select_k_best
from featuretree.operators.split import folds, holdout_series, holdout_split
from featuretree.operators.tree import feature_importance, grow_trees, node_table, score_rows, with_value_ranges
from featuretree.plans import career as C
from featuretree.plans.prepare import prepare_rows
from featuretree.sources.tables import SCHEMAS, SchemaMismatch, check_schema


# ---------------------------------------------------------------- rollups, labels, joins

def _facts(spark, rows):
    return spark.createDataFrame(rows, "playerID string, yearID int, v int")


def _rollup(spark, sources, years):
    stacked = stack_sources({k: _facts(spark, r) for k, r in sources.items()},
                            ["playerID", "yearID", "v"])
    return entity_rollup(stacked, "playerID", "yearID", [("v", "s")], years)


@pytest.fixture(scope="module")
def career_parts(spark):
    bat = _rollup(spark, {
        "b": [("a", 1990, 10), ("a", 1990, 5), ("a", 1991, 20), ("b", 1980, 7), ("d", 2000, 9),
              ("g", 1970, 1)],
        "bp": [("a", 1991, 2), ("b", 1981, 1)]}, "yb")
    fld = _rollup(spark, {
        "f": [("a", 1990, 15), ("a", 1991, 20), ("b", 1980, 7), ("c", 1960, 4), ("f", 1950, None),
              ("g", 1970, 1)],
        "fo": [("a", 1990, 15)], "fp": [("a", 1991, 2)]}, "yf")
    pit = _rollup(spark, {"p": [("a", 1990, 3), ("c", 1960, 4)], "pp": [("c", 1960, 1)]}, "yp")
    people = spark.createDataFrame(
        [("a", "1990"), ("b", "1980"), ("c", "1960"), ("d", "2000"), ("e", None), ("f", "1950"),
         ("g", "1970"), ("h", None)], "playerID string, debut string")
    ballots = spark.createDataFrame(
        [("a", "N"), ("a", "Y"), ("b", "N"), ("b", "N"), ("c", "Y"), ("d", "N"), ("e", "Y"),
         ("f", "N")], "playerID string, inducted string")
    return bat, fld, pit, people, ballots


def test_rollup_sums_repeats_and_counts_years_once(career_parts):
    bat, fld, _, _, _ = career_parts
    got = {r.playerID: (r.yb, r.s) for r in bat.collect()}
    assert got["a"] == (2, 37) and got["b"] == (2, 8)
    fgot = {r.playerID: (r.yf, r.s) for r in fld.collect()}
    assert fgot["a"] == (2, 52) and fgot["f"] == (1, None)


def test_faithful_join_shape(spark, career_parts):
    bat, fld, pit, people, ballots = career_parts

    def widened(part, spec, years):
        """The part's years and sum under the names of the rollup, other measures null."""
        first, second, *rest = spec.career_columns[1:]
        return part.select(career.KEY, F.col(years).alias(first), F.col("s").alias(second),
                           *(F.lit(None).cast("long").alias(c) for c in rest))

    labels = resolve_labels_faithful(ballots, "playerID", "inducted").withColumn(
        "inducted", F.concat("playerID", "inducted"))  # tells the rows apart, as the id may get lost
    out = career.assemble_faithful(labels, widened(bat, career.BATTING, "yb"), widened(fld, career.FIELDING, "yf"),
                                   widened(pit, career.PITCHING, "yp"), people)
    assert out.columns == career.TABLE_COLUMNS
    shown = [c for spec in career.ROLLUPS for c in spec.career_columns[1:3]]
    rows = {r.inducted: tuple(r[c] for c in ["playerID", *shown, "debut"]) for r in out.collect()}
    assert rows == {
        "aY": ("a", 2, 37, 2, 52, 1, 3, "1990"), "bN": ("b", 2, 8, 1, 7, None, None, None),
        "cY": (None, None, None, 1, 4, 1, 5, None), "dN": (None,) * 8, "eY": (None,) * 8,
        "fN": (None, None, None, 1, None, None, None, None)}
    assert out.count() == 6


def test_corrected_labels_one_row_per_player(spark, career_parts):
    *_, ballots = career_parts
    extra = spark.createDataFrame([(None, "Y"), ("a", "Y")], "playerID string, inducted string")
    got = {r.playerID: r.inducted for r in resolve_labels(ballots.union(extra), "playerID",
                                                           "inducted").collect()}
    assert got == {"a": "Y", "b": "N", "c": "Y", "d": "N", "e": "Y", "f": "N"}


def test_faithful_labels_repeats_and_null_key(spark, career_parts):
    *_, ballots = career_parts
    repeat = spark.createDataFrame([("a", "Y")], "playerID string, inducted string")
    rows = resolve_labels_faithful(ballots.union(repeat), "playerID", "inducted").collect()
    assert sorted((r.playerID, r.inducted) for r in rows) == [
        ("a", "Y"), ("a", "Y"), ("b", "N"), ("c", "Y"), ("d", "N"), ("e", "Y"), ("f", "N")]
    null_y = spark.createDataFrame([(None, "Y")], "playerID string, inducted string")
    rows = resolve_labels_faithful(ballots.union(null_y), "playerID", "inducted").collect()
    assert sorted((r.playerID or "", r.inducted) for r in rows) == [
        ("", "Y"), ("a", "Y"), ("c", "Y"), ("e", "Y")]


def test_not_in_three_valued_logic(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    empty = spark.createDataFrame([], "k string")
    assert not_in(left, "k", empty, "k").count() == 3
    some = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in not_in(left, "k", some, "k").collect()] == ["b"]
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    assert not_in(left, "k", with_null, "k").count() == 0


# ---------------------------------------------------------------- CSV and cleaning

# Made-up feature file for the test: quoted fields, \N markers, an empty field,
# a lower-case label and a debut carrying a time.
F2_TEXT = ('"id","2B","debut","y"\n"a","3","1990-04-09","Y"\n\\N,\\N,\\N,"N"\n'
           '"c","","","y"\n"d","\\N","1871-05-04 00:00:00",\\N\n')


def test_schema_mismatch_is_rejected(spark):
    wrong = spark.createDataFrame([("a", 1.5)], "playerID string, yearID double")
    with pytest.raises(SchemaMismatch):
        check_schema(wrong, SCHEMAS["nominations"], "nominations")


# ---------------------------------------------------------------- selection

@pytest.fixture(scope="module")
def chi_rows(spark):
    values = {"f1": [10, 8, 1, 0, 2, 3], "f2": [1] * 6, "f3": [0] * 6, "f4": [5, 3, 4, 9, 8, 7]}
    labels = [1, 1, 0, 0, 0, 0]
    rows = [tuple(float(values[f][i]) for f in values) + (float(labels[i]),) for i in range(6)]
    return spark.createDataFrame(rows, "f1 double, f2 double, f3 double, f4 double, label double")


def test_chi2_scores(chi_rows):
    got = {r.feature: r.score for r in chi2_scores(chi_rows, ["f1", "f2", "f3", "f4"]).collect()}
    assert math.isclose(got["f1"], 18.75) and math.isclose(got["f4"], 2.0)
    assert got["f2"] == 0 and got["f3"] is None


def test_ranking_and_kept_columns(chi_rows):
    scores = chi2_scores(chi_rows, ["f1", "f2", "f3", "f4"])
    assert [r.feature for r in rank_features(scores, 4).orderBy("rank").collect()] == [
        "f1", "f4", "f2", "f3"]
    kept, names = select_k_best(chi_rows, ["f1", "f2", "f3", "f4"], "label", 3)
    assert names == ["f1", "f2", "f4"] and kept.columns == ["f1", "f2", "f4", "label"]


def test_chi2_rejects_negative_values(spark):
    df = spark.createDataFrame([(-1.0, 0.0), (2.0, 1.0)], "f double, label double")
    with pytest.raises(Exception, match="non-negative"):
        chi2_scores(df, ["f"]).collect()


# ---------------------------------------------------------------- ordering and splits

def test_global_row_number_is_a_total_order(spark):
    df = spark.range(0, 500).selectExpr("CAST(id * 7919 % 500 AS INT) AS v",
                                        "CAST(id % 3 AS INT) AS g").repartition(7)
    plain = sorted((r.v, r.row_number) for r in global_row_number(df, [F.col("v")]).collect())
    assert [n for _, n in plain] == list(range(1, 501))
    grouped = global_row_number(df, [F.col("v")], "n", partition_by=["g"]).collect()
    for g in range(3):
        mine = sorted((r.v, r.n) for r in grouped if r.g == g)
        assert [n for _, n in mine] == list(range(1, len(mine) + 1))


def test_split_matches_hash_rule(spark):
    df = spark.createDataFrame([(str(i),) for i in range(1, 12)], "k string")
    expected = {0: [6, 10, 11], 2: [3, 5, 8], 4: [3, 5, 8], 6: [3, 4, 8], 8: [4, 7, 11]}
    for seed, keys in expected.items():
        got = sorted(int(r.k) for r in holdout_split(df, ["k"], 0.2, seed).where("is_test").collect())
        assert got == keys


def test_split_exact_and_stable_across_partitioning(spark):
    df = spark.range(0, 1003).selectExpr("CAST(id AS STRING) AS k")
    a = {r.k for r in holdout_split(df.repartition(1), ["k"], 0.2, 4).where("is_test").collect()}
    b = {r.k for r in holdout_split(df.repartition(9), ["k"], 0.2, 4).where("is_test").collect()}
    assert a == b and len(a) == math.ceil(0.2 * 1003)
    series = holdout_series(df, ["k"], [0, 2]).collect()
    assert len(series) == 2 * 1003
    for it in (1, 2):
        assert sum(1 for r in series if r.iteration == it and r.is_test) == 201


def test_split_of_repeated_rows_is_exact(spark):
    rows = [("x",)] * 40 + [("y",)] * 3
    df = spark.createDataFrame(rows, "k string")
    split = holdout_split(df, ["k"], 0.2, 0, salt=True)
    assert split.columns == ["k", "is_test"]
    assert split.count() == 43 and split.where("is_test").count() == 9
    with pytest.raises(ValueError, match="identify"):
        holdout_split(df, ["k"], 0.2, 0)


def test_split_does_not_sort_or_shuffle_the_rows(spark):
    df = spark.range(5000).selectExpr("CAST(id AS STRING) AS k", "id AS x")
    plan = holdout_series(df, ["k"], [0, 2])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


@pytest.mark.parametrize("n", [0, 3, 1003])
def test_folds_test_every_row_once(spark, n):
    df = spark.range(n).selectExpr("CAST(id AS STRING) AS k")
    rows = folds(df, ["k"], 5, seed=3).collect()
    tested = [r for r in rows if r.is_test]
    assert len(rows) == 5 * n and sorted(int(r.k) for r in tested) == list(range(n))
    sizes = [sum(r.iteration == i for r in tested) for i in range(1, 6)]
    assert max(sizes) - min(sizes) <= 1


# ---------------------------------------------------------------- trees

def _walk(nodes, x):
    by_id = {n.node_id: n for n in nodes}
    children = {}
    for n in nodes:
        if n.parent_id is not None:
            children[(n.parent_id, n.is_left)] = n.node_id
    node = by_id[0]
    while node.feature is not None:
        left = x[int(node.feature)] <= node.threshold
        node = by_id[children[(node.node_id, left)]]
    return node.prediction


def test_tree_matches_hand_computed_splits(spark):
    labels = [0, 0, 0, 0, 1, 1, 1, 0]
    rows = [(c, i, [float(i)], float(y)) for c in ("gini", "entropy")
            for i, y in zip(range(1, 9), labels)]
    df = spark.createDataFrame(rows, "crit string, rid int, x array<double>, y double")
    grown = grow_trees(df, ["crit"], "rid", "x", "y", F.col("crit"))
    nodes = node_table(grown.nodes, ["crit"]).collect()
    for crit, root_imp, right_imp in (("gini", 0.46875, 0.375),
                                      ("entropy", 0.954434, 0.811278)):
        mine = sorted((n for n in nodes if n.crit == crit), key=lambda n: n.node_id)
        assert len(mine) == 5
        assert (mine[0].threshold, mine[2].threshold) == (4.5, 7.5)
        assert (mine[0].count_0, mine[0].count_1) == (5, 3)
        assert math.isclose(mine[0].impurity, root_imp, rel_tol=1e-5)
        assert math.isclose(mine[2].impurity, right_imp, rel_tol=1e-5)
        assert all(_walk(mine, [float(i)]) == y for i, y in zip(range(1, 9), labels))


def test_values_of_one_feature_spread_over_ranges(spark):
    df = spark.range(4000).selectExpr("'a' AS t", "ARRAY(POW(id, 3), 1D) AS _x")   # one continuous, one constant
    rows = with_value_ranges(df, ["t"]).selectExpr("_x[0] AS v", "_r[0] AS r", "_r[1] AS same").orderBy("v").collect()
    assert [r.r for r in rows] == sorted(r.r for r in rows) and {r.same for r in rows} == {0}
    sizes = Counter(r.r for r in rows)
    assert len(sizes) == 32 and max(sizes.values()) < 200


def test_large_nodes_are_split_the_same_way(spark):
    rows = [(i, [float(i * 37 % 101), float(i * i % 13), 2.0], float(i * 7 % 11 < 4)) for i in range(120)]
    df = spark.createDataFrame(rows, "rid int, x array<double>, y double").withColumn("t", F.lit(1))
    found = [sorted(map(tuple, grow_trees(df, ["t"], "rid", "x", "y", "gini", max_depth=4, large_node=n).nodes.collect()), key=str)
             for n in (20, 10**6)]   # the first has large nodes on its upper levels only
    assert found[0] == found[1] and len(found[0]) > 12


def test_zero_gain_split_is_taken(spark):
    rows = [(1, [0.0, 0.0], 0.0), (2, [0.0, 1.0], 1.0), (3, [1.0, 0.0], 1.0), (4, [1.0, 1.0], 0.0)]
    df = spark.createDataFrame(rows, "rid int, x array<double>, y double").withColumn("t", F.lit(1))
    nodes = node_table(grow_trees(df, ["t"], "rid", "x", "y", "gini").nodes, ["t"]).collect()
    assert len(nodes) == 7


def test_materialize_keeps_rows_and_reads_from_the_checkpoint_folder(spark):
    from featuretree.session import checkpoint_dir, materialize
    rows = [(1, "a", [1.0]), (1, "a", [1.0]), (2, None, None), (3, "", [])]
    df = spark.createDataFrame(rows, "k int, s string, x array<double>")
    stored = materialize(df.where(F.col("k") > 0), "test-rows")
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(
        [(k, s, x) for k, s, x in rows], key=repr)
    from urllib.parse import urlparse
    folder = urlparse(checkpoint_dir(spark)).path.rstrip("/")
    files = [urlparse(f).path for f in stored.inputFiles()]
    assert files and all(f.startswith(folder + "/tables/test-rows-") for f in files)


def test_depth_limit_stops_growth_and_default_grows_to_purity(spark):
    labels = [0, 1] * 8
    rows = [(i, [float(i)], float(y)) for i, y in enumerate(labels)]
    df = spark.createDataFrame(rows, "rid int, x array<double>, y double").withColumn("t", F.lit(1))
    shallow = grow_trees(df, ["t"], "rid", "x", "y", "gini", max_depth=1).nodes.collect()
    assert len(shallow) == 3 and max(n.depth for n in shallow) == 1
    full = node_table(grow_trees(df, ["t"], "rid", "x", "y", "gini").nodes, ["t"]).collect()
    leaves = [n for n in full if n.feature is None]
    assert len(leaves) == 16 and all(min(n.count_0, n.count_1) == 0 for n in leaves)


def test_trees_grow_as_deep_as_the_data_needs(spark):
    n = 66  # with alternating labels the best split always cuts off one end
    rows = [(i, [float(i)], float(i % 2)) for i in range(n)]
    df = spark.createDataFrame(rows, "rid int, x array<double>, y double").withColumn("t", F.lit(1))
    grown = grow_trees(df, ["t"], "rid", "x", "y", "gini").nodes
    assert grown.agg(F.max("depth")).first()[0] == n - 1
    nodes = node_table(grown, ["t"]).collect()
    assert len(nodes) == 2 * n - 1
    assert [x.node_id for x in nodes if x.parent_id is None] == [0]
    by_id = {x.node_id: x for x in nodes}
    for parent in (x for x in nodes if x.feature is not None):
        kids = [x for x in nodes if x.parent_id == parent.node_id]
        assert sorted(k.is_left for k in kids) == [False, True]
        assert sum(k.count_0 for k in kids) == by_id[parent.node_id].count_0
        assert sum(k.count_1 for k in kids) == by_id[parent.node_id].count_1


def test_threshold_between_neighbouring_doubles_separates_them(spark):
    low = math.nextafter(1.0, 2.0)
    high = math.nextafter(low, 2.0)
    assert (low + high) / 2 == high  # the midpoint rounds up
    df = spark.createDataFrame([(1, [low], 0.0), (2, [high], 1.0)],
                               "rid int, x array<double>, y double").withColumn("t", F.lit(1))
    nodes = grow_trees(df, ["t"], "rid", "x", "y", "gini").nodes.collect()
    assert len(nodes) == 3 and {n.threshold for n in nodes} == {low, None}


def test_saved_tree_scores_new_rows(spark):
    import random
    rnd = random.Random(5)
    names = ["a b", "c"]
    rows = [(i, float(rnd.randint(0, 30)), float(rnd.randint(0, 9)), float(rnd.random() < 0.4))
            for i in range(200)]
    df = spark.createDataFrame(rows, "rid int, `a b` double, c double, y double")
    df = df.withColumns({"t": F.lit(1), "x": F.array("a b", "c")})
    tree_names = spark.createDataFrame([(1, names)], "t int, feature_names array<string>")
    tree = node_table(grow_trees(df, ["t"], "rid", "x", "y", "gini").nodes, ["t"], tree_names)
    new = [(i, float(rnd.randint(-5, 40)), float(rnd.randint(-2, 12))) for i in range(100)]
    scored = score_rows(tree.drop("t"), spark.createDataFrame(new, "rid int, `a b` double, c double"),
                        "rid", names).collect()
    nodes = [n.asDict() for n in tree.collect()]
    by_index = [Row(**{**n, "feature": n["feature"] and str(names.index(n["feature"]))})
                for n in nodes]
    assert len(scored) == len(new)
    got = {r.rid: (r.node_id, r.prediction) for r in scored}
    assert got == {i: (_walk_leaf(by_index, x), _walk(by_index, x)) for i, *x in new}


def test_feature_importance_matches_node_sums(spark):
    import random
    rnd = random.Random(11)
    rows = []
    for t in ("a", "b"):
        for i in range(120):
            x = [float(rnd.randint(0, 5)), float(rnd.randint(0, 2)), 7.0]
            y = float(x[0] > 2 if rnd.random() < 0.85 else x[1] > 0)
            rows.append((t, i, x, y))
    df = spark.createDataFrame(rows, "t string, rid int, x array<double>, y double")
    nodes = grow_trees(df, ["t"], "rid", "x", "y", "gini").nodes
    names = spark.createDataFrame([("a", ["f0", "f1", "f2"]), ("b", ["f0", "f1", "f2"])],
                                  "t string, feature_names array<string>")
    got = {(r.t, r.feature): r.importance
           for r in feature_importance(nodes, ["t"], names).collect()}
    by_path = {(n.t, n.path): n for n in nodes.collect()}
    for t in ("a", "b"):
        gain = [0.0, 0.0, 0.0]
        for (tree, path), n in by_path.items():
            if tree != t or n.feature_index is None:
                continue
            kids = [by_path[(t, path + "L")], by_path[(t, path + "R")]]
            gain[n.feature_index] += ((n.count_0 + n.count_1) * n.impurity
                                      - sum((k.count_0 + k.count_1) * k.impurity for k in kids))
        total = sum(gain)
        for i in range(3):
            assert math.isclose(got[(t, f"f{i}")], gain[i] / total, abs_tol=1e-9)
        assert got[(t, "f2")] == 0.0
        assert math.isclose(sum(got[(t, f"f{i}")] for i in range(3)), 1.0, rel_tol=1e-9)


def test_tree_laws_and_routing(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        x = [float(rnd.randint(0, 9)), float(rnd.randint(0, 3)), float(rnd.random() < 0.5)]
        y = float((x[0] > 5) != (x[2] > 0) if rnd.random() < 0.8 else rnd.random() < 0.5)
        rows.append((i, x, y, i % 4 != 0))
    rows += [(1000, [1.0, 1.0, 1.0], 0.0, True), (1001, [1.0, 1.0, 1.0], 1.0, True)]
    df = spark.createDataFrame(rows, "rid int, x array<double>, y double, train boolean")
    df = df.withColumn("t", F.lit("only"))
    grown = grow_trees(df, ["t"], "rid", "x", "y", "entropy", "train")
    nodes = node_table(grown.nodes, ["t"]).collect()
    by_id = {n.node_id: n for n in nodes}
    kids = {}
    for n in nodes:
        if n.parent_id is not None:
            kids.setdefault(n.parent_id, []).append(n)
    train = [r for r in rows if r[3]]
    assert (by_id[0].count_0 + by_id[0].count_1) == len(train)
    for parent, children in kids.items():
        assert len(children) == 2
        assert sum(c.count_0 for c in children) == by_id[parent].count_0
        assert sum(c.count_1 for c in children) == by_id[parent].count_1
    for leaf in (n for n in nodes if n.feature is None):
        if leaf.count_0 and leaf.count_1:
            reached = [r for r in train if _walk_leaf(nodes, r[1]) == leaf.node_id]
            assert len({tuple(r[1]) for r in reached}) == 1
    predicted = {r.rid: r.prediction for r in grown.predictions.collect()}
    held_out = [r for r in rows if not r[3]]
    assert set(predicted) == {r[0] for r in held_out}
    assert all(predicted[r[0]] == _walk(nodes, r[1]) for r in held_out)


def _walk_leaf(nodes, x):
    by_id = {n.node_id: n for n in nodes}
    children = {(n.parent_id, n.is_left): n.node_id for n in nodes if n.parent_id is not None}
    node = by_id[0]
    while node.feature is not None:
        node = by_id[children[(node.node_id, x[int(node.feature)] <= node.threshold)]]
    return node.node_id


# ---------------------------------------------------------------- metrics

def _scored(spark, tp, fn, fp, tn):
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 1)] * fp + [(0, 0)] * tn
    return spark.createDataFrame(rows, "truth int, prediction int")


def test_metrics_from_counts(spark):
    scored = _scored(spark, 10, 57, 4, 736)
    m = binary_metrics(scored).first()
    assert math.isclose(m.accuracy, 746 / 807) and int(m.accuracy * 100) == 92
    assert math.isclose(m.precision, 0.714286, rel_tol=1e-5)
    assert math.isclose(m.recall, 0.149254, rel_tol=1e-5)
    assert math.isclose(m.f1, 0.246914, rel_tol=1e-5)
    report = {r.label: r for r in classification_report(scored, ("Elected", "Nominated")).collect()}
    assert math.isclose(report["Nominated"].f1, 0.960209, rel_tol=1e-5)
    assert math.isclose(report["weighted avg"].f1, 0.900988, rel_tol=1e-5)
    cm = {r.actual: (r.pred_1, r.pred_0, r.total) for r in confusion_matrix(scored).collect()}
    assert cm == {"1": (10, 57, 67), "0": (4, 736, 740), "total": (14, 793, 807)}


def test_metrics_without_predicted_positives(spark):
    m = binary_metrics(_scored(spark, 0, 5, 0, 20)).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    cm = {r.actual: (r.pred_1, r.pred_0) for r in confusion_matrix(_scored(spark, 0, 5, 0, 20)).collect()}
    assert cm["1"] == (0, 5) and cm["0"] == (0, 20)


def test_feature_columns_are_in_table_order():
    assert C.TABLE_COLUMNS[0] == "playerID" and C.TABLE_COLUMNS[-2:] == ["debut", "inducted"]
    assert len(C.FEATURES) == 32
