"""Evaluation of binary predictions from confusion counts.

One aggregate of four conditional counts per group (per-partition partials,
tiny final merge) yields every metric; the rest are projections of those
counts.  A zero denominator gives 0.  The positive class is 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuretree.functions.columns import percent_truncated, safe_ratio


def confusion_counts(scored: DataFrame, truth: str = "truth", prediction: str = "prediction",
                     group_by: Sequence[str] = ()) -> DataFrame:
    """``tp fn fp tn n`` (bigint) per group."""
    t, p = F.col(truth).cast("double"), F.col(prediction).cast("double")
    aggs = [F.count_if((t == 1) & (p == 1)).alias("tp"),
            F.count_if((t == 1) & (p != 1)).alias("fn"),
            F.count_if((t != 1) & (p == 1)).alias("fp"),
            F.count_if((t != 1) & (p != 1)).alias("tn"),
            F.count(F.lit(1)).alias("n")]
    grouped = scored.groupBy(*group_by) if group_by else scored
    return grouped.agg(*aggs)


def _f1(tp, fp, fn):
    return safe_ratio(2 * tp, 2 * tp + fp + fn)


def binary_metrics(scored: DataFrame, truth: str = "truth", prediction: str = "prediction",
                   group_by: Sequence[str] = ()) -> DataFrame:
    """n, accuracy, precision, recall and F1 of class 1, per group."""
    c = confusion_counts(scored, truth, prediction, group_by)
    tp, fn, fp, tn = F.col("tp"), F.col("fn"), F.col("fp"), F.col("tn")
    return c.select(*group_by, "n",
                    safe_ratio(tp + tn, F.col("n")).alias("accuracy"),
                    safe_ratio(tp, tp + fp).alias("precision"),
                    safe_ratio(tp, tp + fn).alias("recall"),
                    _f1(tp, fp, fn).alias("f1"))


def confusion_matrix(scored: DataFrame, truth: str = "truth",
                     prediction: str = "prediction") -> DataFrame:
    """Actual by predicted counts, positive class first, with totals.

    Rows ``actual`` = '1', '0', 'total'; columns pred_1, pred_0, total.
    """
    c = confusion_counts(scored, truth, prediction)
    tp, fn, fp, tn = F.col("tp"), F.col("fn"), F.col("fp"), F.col("tn")
    rows = F.array(
        F.struct(F.lit("1").alias("actual"), tp.alias("pred_1"), fn.alias("pred_0"),
                 (tp + fn).alias("total"), F.lit(0).alias("_o")),
        F.struct(F.lit("0").alias("actual"), fp.alias("pred_1"), tn.alias("pred_0"),
                 (fp + tn).alias("total"), F.lit(1).alias("_o")),
        F.struct(F.lit("total").alias("actual"), (tp + fp).alias("pred_1"),
                 (fn + tn).alias("pred_0"), F.col("n").alias("total"), F.lit(2).alias("_o")))
    return (c.select(F.explode(rows).alias("r")).select("r.*").orderBy("_o").drop("_o"))


def classification_report(scored: DataFrame, class_names: tuple[str, str] = ("1", "0"),
                          truth: str = "truth", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support for class 1, class 0, macro and weighted averages."""
    c = confusion_counts(scored, truth, prediction)
    tp, fn, fp, tn, n = (F.col(x) for x in ("tp", "fn", "fp", "tn", "n"))

    def per_class(hit, miss_pred, miss_true):
        precision = safe_ratio(hit, hit + miss_pred)
        recall = safe_ratio(hit, hit + miss_true)
        return precision, recall, safe_ratio(2 * precision * recall, precision + recall)

    p1, r1, f1 = per_class(tp, fp, fn)
    p0, r0, f0 = per_class(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = safe_ratio(s1, n), safe_ratio(s0, n)

    def row(label, precision, recall, f, support, order):
        return F.struct(F.lit(label).alias("label"), precision.alias("precision"),
                        recall.alias("recall"), f.alias("f1"), support.alias("support"),
                        F.lit(order).alias("_o"))

    rows = F.array(
        row(class_names[0], p1, r1, f1, s1, 0),
        row(class_names[1], p0, r0, f0, s0, 1),
        row("macro avg", (p1 + p0) / 2, (r1 + r0) / 2, (f1 + f0) / 2, n, 2),
        row("weighted avg", p1 * w1 + p0 * w0, r1 * w1 + r0 * w0, f1 * w1 + f0 * w0, n, 3))
    return c.select(F.explode(rows).alias("r")).select("r.*").orderBy("_o").drop("_o")


def accuracy_percent(scored: DataFrame, group_by: Sequence[str], truth: str = "truth",
                     prediction: str = "prediction") -> DataFrame:
    """correct, n and the truncated whole-percent accuracy per group."""
    correct = F.count_if(F.col(truth).cast("double") == F.col(prediction).cast("double"))
    agg = scored.groupBy(*group_by).agg(correct.alias("correct"), F.count(F.lit(1)).alias("n"))
    return agg.withColumn("accuracy_pct", percent_truncated(F.col("correct"), F.col("n")))


def positive_rate(scored: DataFrame, group_col: str, prediction: str = "prediction") -> DataFrame:
    """n, predicted positives and their percentage per group, plus an overall row.

    The overall row has ``group_col`` NULL (a ROLLUP of one column).
    """
    agg = scored.rollup(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(prediction).cast("double") == 1).alias("predicted_1"))
    return agg.withColumn("positive_pct",
                          F.col("predicted_1") * F.lit(100.0) / F.col("n"))


def best_per_group(results: DataFrame, score: str, order_col: str,
                   group_by: Sequence[str] = ()) -> DataFrame:
    """Row with the highest ``score`` per group; the lowest ``order_col`` wins ties.

    ``results`` holds one row per (group, iteration): the window's partitions
    are as small as the number of iterations.
    """
    w = Window.partitionBy(*group_by).orderBy(F.col(score).desc(), F.col(order_col))
    return (results.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .drop("_r"))
