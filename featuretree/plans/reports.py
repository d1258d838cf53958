"""Complete runs for readers outside: published files, a report, and experiments on any CSV file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.operators.metrics import binary_metrics
from featuretree.operators.selection import chi2_scores, rank_features
from featuretree.operators.tree import score_rows
from featuretree.plans.experiment import (CRITERIA, TREE, Experiment, best_iterations, numbered_rows, prediction_log,
                                          run_experiment, write_accuracy_csv, write_predictions_csv)
from featuretree.plans.extraction import extract_stages
from featuretree.plans.prepare import LABEL, PREPARED_FEATURES, column_roles, feature_csv_prepare, prepare_rows
from featuretree.session import materialize, work_dir
from featuretree.sources import catalog
from featuretree.sources.feature_csv import read_feature_csv, write_feature_csv
from featuretree.sources.versions import publish, write_version

LAST_ITERATION = 5


def _counts(scored: DataFrame, *keys: str) -> DataFrame:
    hit, truth = F.col("prediction") == 1, F.col("truth") == 1
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(hit & truth).alias("tp"), F.count_if(hit & ~truth).alias("fp"),
        F.count_if(~hit & truth).alias("fn"), F.count_if(~hit & ~truth).alias("tn"))


def _accuracy_writer(exp: Experiment, criterion: str):
    return lambda path: write_accuracy_csv(exp.accuracy.where(F.col("criterion") == criterion), path)


def _predictions_writer(exp: Experiment, criterion: str):
    return lambda path: write_predictions_csv(prediction_log(exp.predictions.where(F.col("criterion") == criterion)), path)


# ---------------------------------------------------------------- published files

def publish_run(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Extract, experiment, and put five CSV outputs under fixed names in ``folder``.

    The new files appear together once all are complete.  One row for each:
    ``(name, path, header, rows)``.
    """
    table = extract_stages(spark, base_dir)["feature_table"]
    exported = write_version(spark, "exports/career_features_csv", lambda new: write_feature_csv(table, new))
    prepared = prepare_rows(read_feature_csv(spark, exported), keep_id=False)
    exp = run_experiment(numbered_rows(prepared), "rid")
    writers = {"extracted_features.csv": lambda path: write_feature_csv(table, path)}
    for criterion in CRITERIA:
        writers[f"DT_{criterion}_accuracy.csv"] = _accuracy_writer(exp, criterion)
        writers[f"DT_{criterion}_predictions.csv"] = _predictions_writer(exp, criterion)
    paths = publish(spark, folder, writers)
    parts = []
    for name, path in paths.items():
        header = F.lit(spark.read.text(path).first().value.replace('"', ""))
        parts.append(spark.read.option("header", "true").csv(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), F.lit(path).alias("path"), header.alias("header"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def published_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`publish_run` into the folder ``published`` beside the other outputs."""
    return publish_run(spark, base_dir, f"{work_dir(spark)}/published")


# ---------------------------------------------------------------- report of the original experiment

def original_experiment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen features and scores, and how each criterion's best tree does, saved as a table.

    The best tree is judged on the last iteration's test rows, whichever
    iteration it comes from, as the original script does.
    """
    rows = materialize(numbered_rows(feature_csv_prepare(spark, base_dir)), "report-rows")
    exp = run_experiment(rows, "rid")
    ranked = rank_features(chi2_scores(rows, PREPARED_FEATURES, LABEL), 10)
    chosen = ranked.agg(F.array_sort(F.collect_list(F.struct("rank", "feature", "score"))).alias("r")).select(
        F.col("r.feature").alias("selected"), F.col("r.score").alias("scores"))
    whole = rows.agg(F.count(F.lit(1)).alias("n"), (F.sum(LABEL) * 100 / F.count(F.lit(1))).alias("positive_pct"))
    best = materialize(best_iterations(exp).select(*TREE), "best-trees")
    tested = rows.join(exp.splits.where((F.col("iteration") == LAST_ITERATION) & F.col("is_test")).select("rid"), "rid")
    nodes = exp.node_rows().join(best, TREE)
    scored = reduce(DataFrame.unionByName, [
        score_rows(nodes.where(F.col("criterion") == c), tested, "rid", PREPARED_FEATURES).select(
            F.lit(c).alias("criterion"), "rid", "prediction") for c in CRITERIA])
    scored = materialize(scored.join(rows.select("rid", F.col(LABEL).alias("truth")), "rid"), "best-tree-predictions")
    sizes = nodes.groupBy(*TREE).agg(F.count(F.lit(1)).cast("int").alias("nodes"))
    metrics = binary_metrics(scored, "truth", "prediction", ["criterion"]).select(
        "criterion", "accuracy", "precision", "recall", "f1")
    report = (sizes.join(_counts(scored, "criterion"), "criterion").join(metrics, "criterion")
              .crossJoin(F.broadcast(chosen)).crossJoin(F.broadcast(whole)))   # one row each
    return catalog.write_table(report.select(
        "criterion", "n", "positive_pct", "selected", "scores", "iteration", "nodes", "test_rows", "tp", "fn", "fp", "tn",
        ((F.col("tp") + F.col("fp")) * 100 / F.col("test_rows")).alias("predicted_pct"),
        "accuracy", "precision", "recall", "f1"), "original_experiment_report")


# ---------------------------------------------------------------- any CSV file

def csv_experiment(spark: SparkSession, path: str) -> DataFrame:
    """The tree experiment on the CSV file or folder ``path``: id first, Y/N label last, features between.

    The last feature may be a date, of which the first four characters count.
    Fields that are no numbers and lines of another length fail the job.  The
    accuracy and predictions of each criterion are left as CSV outputs.
    """
    text = read_feature_csv(spark, path)
    _, features, _ = column_roles(text.columns)
    own = [f"f{i}" for i in range(len(features))]   # the file's names may clash with those used here
    rows = prepare_rows(text.toDF("id", *own, "outcome"), keep_id=False)
    exp = run_experiment(numbered_rows(rows), "rid", own)
    for criterion in CRITERIA:
        write_version(spark, f"exports/csv_{criterion}_accuracy", _accuracy_writer(exp, criterion))
        write_version(spark, f"exports/csv_{criterion}_predictions", _predictions_writer(exp, criterion))
    names = F.array(*map(F.lit, features))
    selected = exp.selected.select("iteration", F.transform(
        "feature_names", lambda f: F.element_at(names, F.substring(f, 2, 9).cast("int") + 1)).alias("selected"))
    return _counts(exp.predictions, *TREE).join(selected, "iteration").select(
        *TREE, "selected", "test_rows", "tp", "fp", "fn", "tn")
