"""How deep should the trees be?  Cross-validation over all labelled players.

Each of five folds is predicted by trees grown on the other four.  The trees are
grown once, without a limit, and read at every depth, so all depths cost as
much as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretree.functions.columns import safe_ratio
from featuretree.operators.split import folds
from featuretree.operators.tree import GrownTrees, predictions_by_depth
from featuretree.plans import career as C
from featuretree.plans.experiment import CRITERIA, TREE, run_experiment
from featuretree.plans.forecast import fit_tree
from featuretree.plans.prepare import prepared_corrected
from featuretree.session import materialize
from featuretree.sources import catalog

FOLDS = 5
DEPTHS = (*range(1, 11), 0)   # 0: no limit


def out_of_fold_predictions(prepared: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """``(criterion, max_depth, playerID, iteration, label, prediction)``: each player once for each tree depth."""
    exp = run_experiment(prepared, C.KEY, select_on="train",
                         split=lambda rows: folds(rows, ["rid"], n_folds))
    by_depth = predictions_by_depth(GrownTrees(exp.nodes, exp.predictions), TREE, "rid", DEPTHS)
    truth = exp.predictions.select(*TREE, "rid", F.col("truth").alias("label"))
    return by_depth.join(truth, [*TREE, "rid"]).select(
        "criterion", "max_depth", F.col("rid").alias(C.KEY), "iteration", "label", "prediction")


def depth_scores(predictions: DataFrame) -> DataFrame:
    """Counts and F1 of each criterion and depth over all folds; the best depth is ``chosen``.

    On ties the smallest depth wins, and no limit counts as the deepest.
    """
    hit, truth = F.col("prediction") == 1, F.col("label") == 1
    counts = predictions.groupBy("criterion", "max_depth").agg(
        F.count_if(hit & truth).alias("tp"), F.count_if(hit & ~truth).alias("fp"),
        F.count_if(~hit & truth).alias("fn"), F.count_if(~hit & ~truth).alias("tn"))
    scored = counts.withColumn("f1", safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")))
    best = Window.partitionBy("criterion").orderBy(F.desc("f1"), F.col("max_depth") == 0, "max_depth")
    return scored.withColumn("chosen", F.row_number().over(best) == 1)


def tree_depth_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the depths, and save a tree of the chosen one on all players for each criterion.

    Leaves the tables ``tree_depth_predictions`` and ``election_tree_<criterion>``.
    """
    prepared = materialize(prepared_corrected(spark, base_dir), "labelled-players")
    predictions = catalog.write_table(out_of_fold_predictions(prepared), "tree_depth_predictions")
    scores = materialize(depth_scores(predictions), "tree-depths")
    chosen = {r.criterion: r.max_depth or None for r in scores.where("chosen").collect()}
    for criterion in CRITERIA:
        if criterion in chosen:
            catalog.write_table(fit_tree(prepared, criterion, max_depth=chosen[criterion]), f"election_tree_{criterion}")
    return scores
