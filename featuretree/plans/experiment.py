"""The election experiment: select features, split, grow trees, score.

For criteria gini and entropy and five seeded 80/20 holdouts (seeds 0, 2, 4,
6, 8, shared by both criteria), the 10 best chi-squared features are kept,
an unpruned tree is grown on the training rows and scored on the test rows.
All ten trees grow in one level-wise job (see :mod:`featuretree.operators.tree`).

Feature selection either uses all rows before splitting (the original
experiment, which lets test labels influence selection) or only each split's
training rows (``select_on="train"``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretree.functions.columns import q
from featuretree.operators.metrics import (accuracy_percent, best_per_group, binary_metrics,
                                           classification_report, confusion_matrix)
from featuretree.operators.ordering import global_row_number
from featuretree.operators.selection import chi2_scores, rank_features
from featuretree.operators.split import holdout_series, holdout_split as split_once
from featuretree.operators.tree import feature_importance, grow_trees, node_table, number_nodes
from featuretree.plans import career as C
from featuretree.plans.prepare import LABEL, PREPARED_FEATURES, feature_csv_prepare, prepared_corrected
from featuretree.sources import catalog
from featuretree.sources.feature_csv import write_report_csv
from featuretree.session import materialize
from featuretree.sources.versions import write_version

SEEDS = (0, 2, 4, 6, 8)
CRITERIA = ("gini", "entropy")
TREE = ["criterion", "iteration"]
CLASS_NAMES = ("Elected", "Nominated")

@dataclass
class Experiment:
    splits: DataFrame        # iteration, rid, is_test
    selected: DataFrame      # iteration, feature_names (array, column order)
    nodes: DataFrame         # criterion, iteration, path, ... (see grow_trees)
    predictions: DataFrame   # criterion, iteration, rid, path (leaf), truth, prediction
    accuracy: DataFrame      # criterion, iteration, test_rows, correct, accuracy, accuracy_pct

    def node_rows(self) -> DataFrame:
        names = self.selected.select("iteration", "feature_names")
        crits = names.withColumn("criterion", F.explode(F.array(*[F.lit(c) for c in CRITERIA])))
        return node_table(self.nodes, TREE, crits)


def _selected_per_iteration(scores: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """``iteration, sel, feature_names``: the k best features in column order."""
    order = Window.partitionBy("iteration").orderBy(F.col("score").desc_nulls_last(),
                                                    F.col("position"))
    best = (scores.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k))
    return best.groupBy("iteration").agg(
        F.array_sort(F.collect_list(F.struct("position", "feature"))).alias("_s")
    ).select("iteration", F.transform("_s", lambda s: s["position"]).alias("sel"),
             F.transform("_s", lambda s: s["feature"]).alias("feature_names"))


def run_experiment(prepared: DataFrame, key: str, features: Sequence[str] = PREPARED_FEATURES,
                   k: int = 10, ratio: float = 0.2, seeds: Sequence[int] = SEEDS,
                   criteria: Sequence[str] = CRITERIA, select_on: str = "all",
                   max_depth: int | None = None,
                   split: Callable[[DataFrame], DataFrame] | None = None) -> Experiment:
    """Run every (criterion, iteration) of the experiment on ``prepared`` rows.

    ``prepared`` has a unique ``key``, the numeric ``features`` and ``label``.
    Iterations are one holdout for each of ``seeds``, unless ``split`` gives each
    row, known by ``rid``, an iteration and ``is_test`` for all it takes part in.
    """
    features = list(features)
    values = ", ".join(f"CAST({q(c)} AS DOUBLE)" for c in features)
    # The prepared rows come out of the whole extraction; store them once so
    # the split, the selection and the trees all read the same rows.
    base = materialize(prepared.selectExpr(f"{q(key)} AS rid", f"ARRAY({values}) AS xs",
                                           f"CAST({LABEL} AS DOUBLE) AS label"),
                       "experiment-rows")
    splits = split(base) if split else holdout_series(base, ["rid"], seeds, ratio)

    if select_on == "all":
        unpacked = base.selectExpr("label", *[f"xs[{i}] AS {q(c)}" for i, c in enumerate(features)])
        scores = chi2_scores(unpacked, features, "label")
        ranked = rank_features(scores, k)
        per_it = ranked.crossJoin(splits.select("iteration").distinct())  # a row for each feature kept
        selected = _selected_per_iteration(per_it, features, k)
    elif select_on == "train":
        train = splits.where(~F.col("is_test"))
        unpacked = train.selectExpr("iteration", "label",
                                    *[f"xs[{i}] AS {q(c)}" for i, c in enumerate(features)])
        scores = chi2_scores(unpacked, features, "label", group_by=["iteration"])
        selected = _selected_per_iteration(scores, features, k)
    else:
        raise ValueError("select_on must be 'all' or 'train'")
    selected = materialize(selected, "experiment-selected")

    # One row per (criterion, iteration, row); the per-iteration selection is
    # a table of one row per iteration, so broadcasting it is bounded.
    rows = (splits.join(F.broadcast(selected), "iteration")
            .withColumn("x", F.transform("sel", lambda p: F.element_at(F.col("xs"), p)))
            .withColumn("criterion", F.explode(F.array(*[F.lit(c) for c in criteria])))
            .withColumn("_train", ~F.col("is_test")))
    grown = grow_trees(rows, TREE, "rid", "x", "label", F.col("criterion"), "_train",
                       max_depth=max_depth)
    truth = splits.where(F.col("is_test")).select("iteration", "rid", F.col("label").alias("truth"))
    predictions = materialize(grown.predictions.join(truth, ["iteration", "rid"]).select(
        *TREE, "rid", "path", "truth", "prediction"), "experiment-predictions")
    acc = accuracy_percent(predictions, TREE, "truth", "prediction")
    accuracy = acc.select(*TREE, F.col("n").alias("test_rows"), "correct",
                          (F.col("correct") * F.lit(100.0) / F.col("n")).alias("accuracy"),
                          "accuracy_pct")
    return Experiment(splits.select("iteration", "rid", "is_test"),
                      selected.select("iteration", "feature_names"), grown.nodes, predictions,
                      accuracy)


# ---------------------------------------------------------------- reports

def best_iterations(exp: Experiment) -> DataFrame:
    """Per criterion the iteration with the highest accuracy; earliest on ties."""
    return best_per_group(exp.accuracy, "accuracy", "iteration", ["criterion"])


def tree_sizes(exp: Experiment) -> DataFrame:
    return exp.nodes.groupBy(*TREE).agg(F.count(F.lit(1)).cast("int").alias("nodes"))


def best_tree_report_df(exp: Experiment) -> DataFrame:
    best = best_iterations(exp).select(*TREE)
    scored = exp.predictions.join(best, TREE)
    metrics = binary_metrics(scored, "truth", "prediction", TREE)
    return (metrics.join(tree_sizes(exp), TREE)
            .select("criterion", "iteration", "n", "accuracy", "precision", "recall", "f1",
                    "nodes"))


def best_tree_confusion_df(exp: Experiment) -> DataFrame:
    """Per criterion, actual by predicted class of the best tree's own test rows, with totals."""
    scored = exp.predictions.join(best_iterations(exp).select(*TREE), TREE)
    return reduce(DataFrame.unionByName, [
        confusion_matrix(scored.where(F.col("criterion") == crit))
        .select(F.lit(crit).alias("criterion"), "actual", "pred_1", "pred_0", "total")
        for crit in CRITERIA])


def write_best_tree_metrics(exp: Experiment) -> DataFrame:
    """Save the best trees' overall metrics and confusion matrices; return the matrices."""
    catalog.write_table(best_tree_report_df(exp), "experiment_best_metrics")
    return catalog.write_table(best_tree_confusion_df(exp), "experiment_best_confusion_matrix")


def tree_depth_profile_df(exp: Experiment) -> DataFrame:
    """One row per leaf: its depth, the rows that reach it, and the depth and size of its tree."""
    leaves = number_nodes(exp.nodes, TREE).where(F.col("feature_index").isNull())
    reached = exp.predictions.groupBy(*TREE, "path").agg(F.count(F.lit(1)).alias("test_rows"))
    trees = leaves.groupBy(*TREE).agg(F.max("depth").alias("tree_depth"),
                                      F.count(F.lit(1)).alias("leaves"))
    tested = exp.accuracy.select(*TREE, F.col("test_rows").alias("_tested"))
    rows = F.coalesce("test_rows", F.lit(0))
    return (leaves.join(reached, [*TREE, "path"], "left").join(trees, TREE).join(tested, TREE)
            .select(*TREE, "node_id", "tree_depth", "leaves", F.col("depth").alias("leaf_depth"),
                    (F.col("count_0") + F.col("count_1")).alias("train_rows"),
                    rows.alias("test_rows"), (rows / F.col("_tested")).alias("test_share")))


def best_tree_nodes_df(exp: Experiment) -> DataFrame:
    best = best_iterations(exp).select(*TREE)
    return (exp.node_rows().join(best, TREE)
            .select("criterion", "node_id", "parent_id", "is_left", "feature", "threshold",
                    "count_0", "count_1", "impurity", "prediction"))


def best_tree_feature_importance_df(exp: Experiment) -> DataFrame:
    best = best_iterations(exp).select(*TREE)
    names = exp.selected.join(best, "iteration")
    return (feature_importance(exp.nodes.join(best, TREE), TREE, names)
            .select("criterion", "iteration", (F.col("feature_index") + 1).alias("position"),
                    "feature", "importance"))


def write_experiment_outputs(exp: Experiment, out_dir: str) -> None:
    """Accuracy and prediction CSVs per criterion; nodes and all metrics of the best trees."""
    for crit in CRITERIA:
        acc = exp.accuracy.where(F.col("criterion") == crit)
        write_report_csv(acc.select("iteration", "accuracy_pct"),
                         f"{out_dir}/{crit}_accuracy_csv", "Dataset number, Accuracy",
                         single_file=True)
        log = exp.predictions.where(F.col("criterion") == crit)
        write_report_csv(log.select("iteration", "truth", "prediction"),
                         f"{out_dir}/{crit}_predictions_csv",
                         "Iteration, Classification, Prediction")
    best = best_iterations(exp).select(*TREE)
    best_scored = exp.predictions.join(best, TREE)
    reports = None
    for crit in CRITERIA:
        part = classification_report(best_scored.where(F.col("criterion") == crit),
                                     CLASS_NAMES, "truth", "prediction")
        part = part.select(F.lit(crit).alias("criterion"), "*")
        reports = part if reports is None else reports.unionByName(part)
    catalog.write_table(reports, "experiment_best_class_report")
    write_best_tree_metrics(exp)
    catalog.write_table(best_tree_nodes_df(exp), "experiment_best_tree_nodes")


# ---------------------------------------------------------------- jobs

def numbered_rows(rows: DataFrame) -> DataFrame:
    """Prepared rows without an id, such as those of the original CSV export, numbered as ``rid``.

    The rows have no id of their own and may repeat; numbering them in the
    order of their content makes copies interchangeable, so the splits stay
    fixed as a multiset.
    """
    order = [F.col(f"`{c}`") for c in rows.columns]
    return global_row_number(rows, order, "rid")


def election_tree_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    exp = run_experiment(numbered_rows(feature_csv_prepare(spark, base_dir)), "rid", select_on="all")
    write_version(spark, "experiment", lambda new: write_experiment_outputs(exp, new))
    return exp.accuracy.select(*TREE, "test_rows", "accuracy_pct")


def corrected_experiment(spark: SparkSession, base_dir: str, select_on: str) -> Experiment:
    return run_experiment(prepared_corrected(spark, base_dir), C.KEY, select_on=select_on)


def election_tree_experiment_train_selected(spark: SparkSession, base_dir: str) -> DataFrame:
    exp = corrected_experiment(spark, base_dir, "train")
    return (exp.accuracy.join(exp.selected.withColumnRenamed("feature_names", "selected"),
                              "iteration")
            .select(*TREE, "test_rows", "selected", "accuracy_pct"))


def best_tree_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_tree_report_df(corrected_experiment(spark, base_dir, "train"))


def best_tree_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of each criterion's best holdout tree, saved with its metrics."""
    return write_best_tree_metrics(corrected_experiment(spark, base_dir, "train"))


def tree_depth_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape of every tree of the experiment and where its test players end up."""
    return tree_depth_profile_df(corrected_experiment(spark, base_dir, "train"))


def best_tree_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_tree_nodes_df(corrected_experiment(spark, base_dir, "train"))


def best_tree_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per criterion, how much each selected feature drives the best holdout tree."""
    return best_tree_feature_importance_df(corrected_experiment(spark, base_dir, "train"))


def repeated_holdout_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    exp = corrected_experiment(spark, base_dir, "all")
    return exp.accuracy.select(*TREE, "test_rows", "correct", "accuracy")


def single_tree(spark: SparkSession, base_dir: str, criterion: str) -> Experiment:
    """The tree of iteration 1 (seed 0) with features chosen on its training rows."""
    return run_experiment(prepared_corrected(spark, base_dir), C.KEY, seeds=(0,),
                          criteria=(criterion,), select_on="train")


def _node_rows_single(exp: Experiment) -> DataFrame:
    crit_names = exp.nodes.select("criterion", "iteration").distinct().join(
        exp.selected, "iteration")
    return node_table(exp.nodes, TREE, crit_names).select(
        "node_id", "parent_id", "is_left", "feature", "threshold", "count_0", "count_1",
        "impurity", "prediction")


def tree_fit_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    return _node_rows_single(single_tree(spark, base_dir, "gini"))


def tree_fit_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    return _node_rows_single(single_tree(spark, base_dir, "entropy"))


def tree_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    exp = single_tree(spark, base_dir, "gini")
    return exp.predictions.select(F.col("rid").alias(C.KEY), F.col("truth").alias("label"),
                                  "prediction")


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    prepared = materialize(prepared_corrected(spark, base_dir).select(C.KEY, LABEL), "labelled-players")
    return split_once(prepared, [C.KEY], 0.2, 0).select(C.KEY, LABEL, "is_test")


def holdout_split_series(spark: SparkSession, base_dir: str) -> DataFrame:
    prepared = materialize(prepared_corrected(spark, base_dir).select(C.KEY), "labelled-players")
    return holdout_series(prepared, [C.KEY], SEEDS, 0.2).select("iteration", C.KEY, "is_test")


# ---------------------------------------------------------------- logs and files

def prediction_log(scored: DataFrame, iteration: str = "iteration", truth: str = "truth",
                   prediction: str = "prediction") -> DataFrame:
    """The stacked test predictions as integers: iteration, classification, prediction."""
    return scored.select(F.col(iteration).cast("int").alias("iteration"),
                         F.col(truth).cast("int").alias("classification"),
                         F.col(prediction).cast("int").alias("prediction"))


def write_accuracy_csv(accuracy: DataFrame, path: str) -> None:
    """``Dataset number, Accuracy`` lines, one per iteration, ascending (one small file)."""
    write_report_csv(accuracy.select("iteration", "accuracy_pct"), path,
                     "Dataset number, Accuracy", single_file=True)


def write_predictions_csv(log: DataFrame, path: str) -> None:
    """``Iteration, Classification, Prediction`` lines; a folder of parts, no padding rows."""
    write_report_csv(log.select("iteration", "classification", "prediction"), path,
                     "Iteration, Classification, Prediction")


def best_iteration(accuracy: DataFrame, group_by=()) -> DataFrame:
    """The iteration with the highest unrounded accuracy; the earliest wins ties."""
    return best_per_group(accuracy, "accuracy", "iteration", list(group_by))
