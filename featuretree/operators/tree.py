"""Unpruned binary decision trees (CART), grown level by level as Spark jobs.

Why not MLlib's ``DecisionTreeClassifier``: it bins every feature into at
most ``maxBins`` candidate thresholds, refuses zero-gain splits and merges
sibling leaves that predict the same class.  The trees here are the classic
unpruned CART: every midpoint between neighbouring distinct values is a
candidate, a node is split while it is impure and some feature still varies
in it, and ``x <= threshold`` goes left.

A node whose rows fit into one task is finished there, with all nodes below it
(see :mod:`featuretree.operators.subtrees`).  Levels above such nodes are a
handful of distributed steps each:

1. explode each row's feature vector to ``(tree, node, feature, value, label)``
   and count classes per distinct value (map-side combined);
2. running sums ordered by value turn the counts into left/right class counts
   for every threshold, and the impurity gain.  One task sums a node's distinct
   values of one feature.  On levels where these are too many for that, many tasks do:
   the values are cut into ranges, and sums run inside each range and over their totals;
3. the best split per node is an aggregate (highest gain, then lowest
   feature index, then lowest threshold, so ties resolve the same way every
   time);
4. rows are routed to their child with a join against the level's nodes.

A node is named by its path from the root, one letter per step (``L`` or
``R``), so trees may be as deep as the data makes them.

Many trees (criteria × holdout iterations) grow together: the tree columns
are part of every key.  Held-out rows travel down the same levels without
contributing to the counts, so predictions come out of the growth loop.
Nodes and routed rows are written every level, as Parquet in the shared
checkpoint folder, which keeps the lineage short, survives lost executors and
sizes each level by its files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from featuretree.operators.ordering import global_row_number
from featuretree.operators.subtrees import subtree_grower
from featuretree.session import ScratchTables, materialize
from featuretree.sources.sql import sql_over

GINI = "gini"
ENTROPY = "entropy"

# Ranges into which the values of a feature are cut, about equal in rows.
VALUE_RANGES = 32
# Rows of a node that one task no longer takes; also how many distinct values are summed range by range.
LARGE_NODE = 4_000_000

# Feature values of a node up to which one task grows everything below it (256 MB).
SUBTREE_VALUES = 32_000_000

# Joins with node tables that are chained before the scored rows are written.
LEVELS_PER_WRITE = 4


@dataclass
class GrownTrees:
    """Result of :func:`grow_trees`.

    ``nodes``: one row per node with tree columns, ``path`` (empty for the
    root), depth, counts, impurity, prediction, ``feature_index`` and
    ``threshold`` (NULL at leaves).  ``predictions``: the leaf (``path``) and
    its prediction for every held-out row, keyed by tree columns and row id.
    """
    nodes: DataFrame
    predictions: DataFrame


def grow_trees(rows: DataFrame, tree_cols: Sequence[str], id_col: str, features_col: str,
               label_col: str, criterion: Column | str, train_col: str | None = None,
               max_depth: int | None = None, large_node: int = LARGE_NODE,
               weight_col: str | None = None, random_features: int | None = None, seed: int = 0,
               subtree_values: int = SUBTREE_VALUES) -> GrownTrees:
    """Grow one tree per distinct value of ``tree_cols``.

    ``rows``: tree columns, a row id, ``features_col`` (array<double>, the
    same length within a tree), a 0/1 label and optionally ``train_col``
    (rows with False are routed but not learned from).  ``criterion`` is
    'gini', 'entropy' or a column holding one of them per tree.
    With ``max_depth`` None the trees grow until every leaf is pure or has
    no varying feature.  ``weight_col`` holds how many times a row counts.
    With ``random_features`` each split looks at so many of the features that
    vary in its node, drawn by ``seed``.  Nodes of ``large_node`` rows or more
    than ``subtree_values`` feature values are split by many tasks, all others
    inside one.
    """
    tree_cols = list(tree_cols)
    crit = F.lit(criterion) if isinstance(criterion, str) else criterion
    with ScratchTables(rows.sparkSession) as scratch:
        stored = scratch.store(rows.select(
            *tree_cols, F.col(id_col).alias("_rid"), F.col(features_col).alias("_x"),
            F.col(label_col).cast("double").alias("_y"), crit.alias("_crit"),
            (F.col(train_col) if train_col else F.lit(True)).alias("_train"),
            (F.col(weight_col) if weight_col else F.lit(1)).cast("long").alias("_w")), "tree-rows")
        totals = stored.where("_train").groupBy(*tree_cols).agg(
            F.sum(F.when(F.col("_y") != 1, F.col("_w")).otherwise(0)).alias("_t0"),
            F.sum(F.when(F.col("_y") == 1, F.col("_w")).otherwise(0)).alias("_t1"))
        totals = scratch.store(totals, "tree-sizes")
        active = (stored.join(totals, tree_cols)
                  .withColumns({"path": F.lit(""), "_leaf": F.lit(None).cast("double")}))
        width = stored.agg(F.max(F.size("_x"))).first()[0] or 1
        fits = F.col("_rows") <= min(subtree_values // max(width, 1), large_node - 1)
        levels: list[DataFrame] = []
        finished: list[DataFrame] = []
        small: list[DataFrame] = []
        while True:
            held = scratch.store(active.groupBy(*tree_cols, "path").agg(F.count("*").alias("_rows")), "tree-sizes")
            small.append(active.join(held.where(fits), [*tree_cols, "path"], "left_semi"))
            if held.where(~fits).isEmpty():
                break
            active = active.join(held.where(~fits), [*tree_cols, "path"], "left_semi")
            counts = scratch.store(_value_counts(active, tree_cols), "tree-values")
            distinct = counts.groupBy(*tree_cols, "path", "_f").count().agg(F.max("count")).first()[0] or 0
            nodes = scratch.store(_level_nodes(counts, tree_cols, len(levels), max_depth is None or len(levels) < max_depth,
                                               distinct >= large_node, random_features, seed), "tree-nodes")
            levels.append(nodes.drop("_l0", "_l1"))
            moved = scratch.store(_descend(active, nodes, tree_cols), "tree-rows")
            finished.append(moved.where(F.col("_leaf").isNotNull()).select(
                *tree_cols, F.col("_rid").alias(id_col), "path", F.col("_leaf").alias("prediction")))
            active = moved.where(F.col("_leaf").isNull())
        below = scratch.store(_subtrees(reduce(DataFrame.unionByName, small), tree_cols, max_depth, random_features, seed),
                              "tree-subtrees")
        levels.append(below.where(F.col("depth").isNotNull()).drop("_rid"))
        finished.append(below.where(F.col("depth").isNull()).select(*tree_cols, F.col("_rid").alias(id_col), "path", "prediction"))
        return GrownTrees(materialize(reduce(DataFrame.unionByName, levels), "tree-nodes"),
                          materialize(reduce(DataFrame.unionByName, finished), "tree-predictions"))


def _subtrees(rows: DataFrame, tree_cols: list[str], max_depth: int | None, random_features: int | None, seed: int) -> DataFrame:
    """The nodes below (and with) those that ``rows`` are in, and the leaves of held-out rows, which have no ``depth``."""
    schema = T.StructType([
        *(rows.schema[c] for c in (*tree_cols, "path")), T.StructField("depth", T.IntegerType()),
        T.StructField("count_0", T.LongType()), T.StructField("count_1", T.LongType()),
        T.StructField("impurity", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
        T.StructField("feature_index", T.IntegerType()), T.StructField("threshold", T.DoubleType()), rows.schema["_rid"]])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    grower = subtree_grower(tree_cols, to_arrow_schema(schema), max_depth, random_features, seed)
    return (rows.select(*tree_cols, "path", "_rid", "_x", "_y", "_crit", "_train", "_w", F.xxhash64(*tree_cols).alias("_tree"))
            .groupBy(*tree_cols, "path").applyInArrow(grower, schema))


def with_value_ranges(rows: DataFrame, tree_cols: Sequence[str], ranges: int = VALUE_RANGES) -> DataFrame:
    """Add ``_r``: for each value in ``_x`` the number of its range; higher ranges have higher values."""
    shares = F.array(*(F.lit(i / ranges) for i in range(1, ranges)))
    cuts = (rows.select(*tree_cols, F.posexplode("_x").alias("_i", "_v")).groupBy(*tree_cols, "_i")
            .agg(F.array_distinct(F.percentile_approx("_v", shares, 1000)).alias("_cuts"))
            .groupBy(*tree_cols).agg(F.map_from_entries(F.collect_list(F.struct("_i", "_cuts"))).alias("_cuts")))
    below = F.transform("_x", lambda v, i: F.size(F.filter(F.element_at("_cuts", i), lambda c: c < v)))
    return rows.join(F.broadcast(cuts), list(tree_cols), "left").withColumn("_r", below).drop("_cuts")  # few rows


def _descend(active: DataFrame, nodes: DataFrame, tree_cols: list[str]) -> DataFrame:
    """Move rows from the nodes of one level to their children.

    A held-out row that meets a leaf keeps the leaf's path and prediction and
    matches no later level; a training row is dropped there.
    """
    at = nodes.select(*tree_cols, "path", "feature_index", "threshold", "_l0", "_l1",
                      F.when(F.col("feature_index").isNull(), F.col("prediction")).alias("_met"))
    splits = F.col("feature_index").isNotNull()
    left = F.element_at("_x", F.col("feature_index") + 1) <= F.col("threshold")
    moved = active.join(at, [*tree_cols, "path"], "left").select(
        *tree_cols, "_rid", "_x", "_y", "_crit", "_train", "_w",
        F.when(left, F.col("_l0")).otherwise(F.col("_t0") - F.col("_l0")).alias("_t0"),
        F.when(left, F.col("_l1")).otherwise(F.col("_t1") - F.col("_l1")).alias("_t1"),
        F.when(splits, F.concat("path", F.when(left, "L").otherwise("R")))
        .otherwise(F.col("path")).alias("path"),
        F.coalesce("_leaf", "_met").alias("_leaf"))
    return moved.where(~F.col("_train") | F.col("_leaf").isNull())


_IMPURITY_SQL = """CASE WHEN ({a}) + ({b}) = 0 THEN 0D
  WHEN {crit} = 'gini' THEN 1D - POW(({a}) / (({a}) + ({b})), 2) - POW(({b}) / (({a}) + ({b})), 2)
  ELSE -(CASE WHEN ({a}) > 0 THEN ({a}) / (({a}) + ({b})) * LOG2(({a}) / (({a}) + ({b}))) ELSE 0D END
        + CASE WHEN ({b}) > 0 THEN ({b}) / (({a}) + ({b})) * LOG2(({b}) / (({a}) + ({b}))) ELSE 0D END)
  END"""


def _impurity_sql(a: str, b: str, crit: str = "_crit") -> str:
    return _IMPURITY_SQL.format(a=a, b=b, crit=crit)


def _node_keys(tree_cols: list[str]) -> str:
    return ", ".join([f"`{c}`" for c in tree_cols] + ["path", "_crit", "_t0", "_t1"])


def _value_counts(active: DataFrame, tree_cols: list[str]) -> DataFrame:
    """Training rows of both classes (``_c0``, ``_c1``) for each distinct value ``_v`` of feature ``_f`` in a node."""
    keys = _node_keys(tree_cols)
    return sql_over(f"""
    SELECT {keys}, e.pos AS _f, e.col AS _v, SUM(IF(_y <> 1, _w, 0)) AS _c0, SUM(IF(_y = 1, _w, 0)) AS _c1
    FROM {{rows}} LATERAL VIEW OUTER POSEXPLODE(_x) e AS pos, col
    WHERE _train
    GROUP BY {keys}, e.pos, e.col""", rows=active)


def _level_nodes(counts: DataFrame, tree_cols: list[str], depth: int,
                 may_split: bool, by_range: bool, random_features: int | None, seed: int) -> DataFrame:
    """Node rows of one level, from its :func:`_value_counts`: class counts, impurity, prediction and best split.

    The class counts of a node (``_t0``, ``_t1``) come with its rows from the
    split that made it, so running sums give the counts on both sides of every
    threshold.  ``_l0`` and ``_l1`` are the counts left of the chosen one.  A
    midpoint that rounds up to the higher value would leave the right side
    empty, so the lower value is the threshold then.
    """
    keys = _node_keys(tree_cols)
    gain = (f"({_impurity_sql('_t0', '_t1')}) - (_l0 + _l1) / (_t0 + _t1) * "
            f"({_impurity_sql('_l0', '_l1')}) - (_t0 + _t1 - _l0 - _l1) / (_t0 + _t1) * "
            f"({_impurity_sql('_t0 - _l0', '_t1 - _l1')})")
    if by_range:
        counts = with_value_ranges(counts.withColumn("_x", F.array("_v")), [*tree_cols, "_f"]).withColumn("_range", F.col("_r")[0])
        sums = f"""
    ranges AS (
      SELECT {keys}, _f, _range, SUM(_c0) AS _s0, SUM(_c1) AS _s1, MIN(_v) AS _least
      FROM stats GROUP BY {keys}, _f, _range),
    before AS (
      SELECT {keys}, _f, _range, (SUM(_s0) OVER w) - _s0 AS _b0, (SUM(_s1) OVER w) - _s1 AS _b1,
             LEAD(_least) OVER w AS _after
      FROM ranges WINDOW w AS (PARTITION BY {keys}, _f ORDER BY _range)),
    cum AS (
      SELECT *, _b0 + SUM(_c0) OVER w AS _l0, _b1 + SUM(_c1) OVER w AS _l1, COALESCE(LEAD(_v) OVER w, _after) AS _next
      FROM stats LEFT JOIN before USING ({keys}, _f, _range)
      WINDOW w AS (PARTITION BY {keys}, _f, _range ORDER BY _v)),"""
    else:
        sums = f"""
    cum AS (
      SELECT *, SUM(_c0) OVER w AS _l0, SUM(_c1) OVER w AS _l1, LEAD(_v) OVER w AS _next
      FROM stats WINDOW w AS (PARTITION BY {keys}, _f ORDER BY _v)),"""
    split = "CASE WHEN _next IS NOT NULL THEN NAMED_STRUCT('f', _f, 't', _mid, 'l0', _l0, 'l1', _l1) END"
    merit = f"CASE WHEN _next IS NOT NULL THEN NAMED_STRUCT('g', {gain}, 'f', -_f, 't', -_mid) END"
    if random_features is None:
        nodes = f"nodes AS (SELECT {keys}, MAX_BY({split}, {merit}) AS _best FROM cut GROUP BY {keys})"
    else:  # the best split of each feature, then the best of the features drawn
        draw = f"XXHASH64({', '.join(f'`{c}`' for c in tree_cols)}, path, _f, {int(seed)})"
        nodes = f"""
    tops AS (SELECT {keys}, _f, MAX_BY({split}, {merit}) AS _s, MAX({merit}) AS _m FROM cut GROUP BY {keys}, _f),
    nodes AS (
      SELECT {keys}, ARRAY_MAX(TRANSFORM(SLICE(ARRAY_SORT(COLLECT_LIST(
          CASE WHEN _s IS NOT NULL THEN NAMED_STRUCT('draw', {draw}, 'm', _m, 's', _s) END)), 1, {int(random_features)}),
          d -> NAMED_STRUCT('m', d.m, 's', d.s))).s AS _best
      FROM tops GROUP BY {keys})"""
    sql = f"""
    WITH stats AS (SELECT * FROM {{counts}}),{sums}
    cut AS (
      SELECT *, CASE WHEN (_v + _next) / 2 < _next THEN (_v + _next) / 2 ELSE _v END AS _mid
      FROM cum),
    {nodes}
    SELECT {", ".join(f"`{c}`" for c in tree_cols)}, path, {depth} AS depth,
      _t0 AS count_0, _t1 AS count_1, {_impurity_sql('_t0', '_t1')} AS impurity,
      CASE WHEN _t1 > _t0 THEN 1D ELSE 0D END AS prediction,
      CASE WHEN _split THEN CAST(_best.f AS INT) END AS feature_index,
      CASE WHEN _split THEN CAST(_best.t AS DOUBLE) END AS threshold,
      CASE WHEN _split THEN _best.l0 END AS _l0, CASE WHEN _split THEN _best.l1 END AS _l1
    FROM (SELECT *, _t0 > 0 AND _t1 > 0 AND _best IS NOT NULL
                    AND {str(may_split).upper()} AS _split FROM nodes)
    """
    return sql_over(sql, counts=counts)


def _parent_path() -> Column:
    """Path of a node's parent, NULL for the root."""
    return F.when(F.col("path") != "", F.expr("LEFT(path, LENGTH(path) - 1)"))


def number_nodes(nodes: DataFrame, tree_cols: Sequence[str]) -> DataFrame:
    """Add ``node_id``: 0 for the root, then level by level from left to right."""
    numbered = global_row_number(nodes, [F.col("depth"), F.col("path")], "_rn",
                                 partition_by=list(tree_cols))
    return numbered.withColumn("node_id", (F.col("_rn") - 1).cast("int")).drop("_rn")


def node_table(nodes: DataFrame, tree_cols: Sequence[str], names: DataFrame | None = None,
               names_col: str = "feature_names") -> DataFrame:
    """Readable node rows: node_id (root 0, breadth first), parent_id, is_left, feature name.

    ``names`` maps each tree (its tree columns) to the array of its feature
    names; without it the feature is reported by index.
    """
    tree_cols = list(tree_cols)
    numbered = number_nodes(nodes, tree_cols)
    parents = numbered.select(*tree_cols, F.col("path").alias("_parent"),
                              F.col("node_id").alias("parent_id"))
    out = (numbered.withColumn("_parent", _parent_path())
           .join(parents, tree_cols + ["_parent"], "left"))
    if names is not None:
        out = out.join(names.select(*tree_cols, names_col), tree_cols, "left")
        feature = F.element_at(F.col(names_col), F.col("feature_index") + 1)
    else:
        feature = F.col("feature_index").cast("string")
    return out.select(
        *tree_cols, "node_id", "parent_id",
        F.when(F.col("path") != "", F.endswith("path", F.lit("L"))).alias("is_left"),
        F.when(F.col("feature_index").isNotNull(), feature).alias("feature"),
        "threshold", "count_0", "count_1", "impurity", "prediction")


def score_rows(tree: DataFrame, rows: DataFrame, id_col: str,
               features: Sequence[str]) -> DataFrame:
    """Predict ``rows`` with a saved tree: ``id_col``, ``prediction`` and the leaf's ``node_id``.

    ``tree`` holds the node rows of one tree as :func:`node_table` names them.
    Every pass joins the rows that are still on their way with the nodes.
    """
    children = tree.where(F.col("parent_id").isNotNull()).groupBy(
        F.col("parent_id").alias("node_id")).agg(
        F.max(F.when(F.col("is_left"), F.col("node_id"))).alias("_left"),
        F.max(F.when(~F.col("is_left"), F.col("node_id"))).alias("_right"))
    values = F.create_map(*[part for c in features
                            for part in (F.lit(c), F.col(f"`{c}`").cast("double"))])
    with ScratchTables(rows.sparkSession) as scratch:
        steps = scratch.store(tree.join(children, "node_id", "left").select(
            "node_id", "feature", "threshold", "prediction", "_left", "_right"), "tree-steps")
        waiting = rows.select(F.col(id_col), values.alias("_x"), F.lit(0).alias("node_id"))
        finished: list[DataFrame] = []
        while True:
            for _ in range(LEVELS_PER_WRITE):
                goes_left = F.element_at("_x", F.col("feature")) <= F.col("threshold")
                waiting = waiting.select(id_col, "_x", "node_id").join(steps, "node_id").select(
                    id_col, "_x",
                    F.when(F.col("feature").isNull(), F.col("node_id"))
                    .when(goes_left, F.col("_left")).otherwise(F.col("_right")).alias("node_id"),
                    F.when(F.col("feature").isNull(), F.col("prediction")).alias("prediction"))
            waiting = scratch.store(waiting, "tree-scored")
            finished.append(waiting.where(F.col("prediction").isNotNull())
                            .select(id_col, "prediction", "node_id"))
            waiting = waiting.where(F.col("prediction").isNull())
            if waiting.isEmpty():
                return materialize(reduce(DataFrame.unionByName, finished), "tree-scored")


def predictions_by_depth(grown: GrownTrees, tree_cols: Sequence[str], id_col: str,
                         depths: Sequence[int]) -> DataFrame:
    """What every tree would predict if growth had stopped at each of ``depths``; 0 sets no limit.

    A tree stopped early is the top of the full one, since a split depends only
    on the rows above it.  So a held-out row's leaf names the node it would have
    ended in, and the full tree serves all depths: ``(*tree_cols, id_col,
    max_depth, prediction)``.
    """
    end = F.when(F.col("max_depth") > 0, F.expr("LEFT(path, max_depth)")).otherwise(F.col("path"))
    reached = (grown.predictions.select(*tree_cols, id_col, "path", F.explode(F.array(*map(F.lit, depths))).alias("max_depth"))
               .withColumn("path", end))
    return reached.join(grown.nodes.select(*tree_cols, "path", "prediction"), [*tree_cols, "path"]).select(
        *tree_cols, id_col, "max_depth", "prediction")


def feature_importance(nodes: DataFrame, tree_cols: Sequence[str], names: DataFrame,
                       names_col: str = "feature_names") -> DataFrame:
    """Share of each tree's total impurity decrease contributed by each feature.

    A split node's decrease is ``n·impurity`` minus the same sum over its two
    children; per tree the decreases are summed by feature and divided by
    their total (a tree without splits gives every feature 0).  ``names``
    holds each tree's feature names, so unused features are listed with 0.
    Only the node table is read: the cost grows with the trees, not the rows.
    """
    tree_cols = list(tree_cols)
    weighted = (F.col("count_0") + F.col("count_1")) * F.col("impurity")
    children = (nodes.select(*tree_cols, _parent_path().alias("path"), weighted.alias("_w"))
                .groupBy(*tree_cols, "path").agg(F.sum("_w").alias("_child_w")))
    gains = (nodes.where(F.col("feature_index").isNotNull())
             .join(children, tree_cols + ["path"])
             .groupBy(*tree_cols, "feature_index")
             .agg(F.sum(weighted - F.col("_child_w")).alias("_gain")))
    listed = names.select(*tree_cols, F.posexplode(names_col).alias("feature_index", "feature"))
    per_feature = listed.join(gains, tree_cols + ["feature_index"], "left").fillna(0.0, ["_gain"])
    total = F.sum("_gain").over(Window.partitionBy(*tree_cols))
    return per_feature.select(
        *tree_cols, "feature_index", "feature",
        F.when(total > 0, F.col("_gain") / total).otherwise(F.lit(0.0)).alias("importance"))
