"""Chi-squared feature scores and k-best selection.

The score treats each non-negative feature value as a count: for feature j
and class c, ``O_c`` is the sum of the feature over rows of class c and
``E_c = (n_c / n) · (O_0 + O_1)``; the score is ``Σ_c (O_c − E_c)² / E_c``.
This is not the categorical test behind MLlib's chi-squared selector, which
treats each distinct value as a category.

Every score comes out of one global aggregate (per-partition partial sums,
then one tiny final merge), so the cost is one pass over the rows whatever
their number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuretree.functions.columns import q, text_literal
from featuretree.sources.sql import sql_over


def chi2_scores(df: DataFrame, features: Sequence[str], label: str = "label",
                group_by: Sequence[str] = ()) -> DataFrame:
    """``(*group_by, position, feature, score)`` for every feature, in column order.

    A feature summing to zero scores NULL; a negative value fails the job.
    ``label`` holds 0/1 classes.  With ``group_by`` one set of scores is
    computed per group in the same pass.
    """
    y = f"CAST({q(label)} AS DOUBLE)"
    aggs = ["COUNT(1) AS _n", f"SUM({y}) AS _n1"]
    entries = []
    for i, name in enumerate(features):
        x = f"CAST({q(name)} AS DOUBLE)"
        aggs += [f"SUM({x}) AS _s{i}", f"SUM({x} * {y}) AS _p{i}", f"MIN({x}) AS _m{i}"]
        o1, s = f"_p{i}", f"_s{i}"
        o0, e0, e1 = f"({s} - {o1})", f"((_n - _n1) / _n * {s})", f"(_n1 / _n * {s})"
        score = (f"CASE WHEN _m{i} < 0 THEN CAST(RAISE_ERROR("
                 f"{text_literal('chi-squared needs non-negative values: ' + name)}) AS DOUBLE) "
                 f"WHEN {s} = 0 THEN CAST(NULL AS DOUBLE) "
                 f"ELSE TRY_ADD(TRY_DIVIDE(POW({o0} - {e0}, 2), {e0}), "
                 f"TRY_DIVIDE(POW({o1} - {e1}, 2), {e1})) END")
        entries.append(f"NAMED_STRUCT('position', {i + 1}, 'feature', {text_literal(name)}, "
                       f"'score', CAST({score} AS DOUBLE))")
    keys = ", ".join(q(c) for c in group_by)
    group_sql = f"GROUP BY {keys}" if group_by else ""
    keys_out = f"{keys}, " if group_by else ""
    sql = (f"SELECT {keys_out}e.position, e.feature, e.score FROM ("
           f"SELECT {keys_out}{', '.join(aggs)} FROM {{rows}} {group_sql}) "
           f"LATERAL VIEW INLINE(ARRAY({', '.join(entries)})) e AS position, feature, score")
    return sql_over(sql, rows=df)


def rank_features(scores: DataFrame, k: int) -> DataFrame:
    """The k best features: higher score first, NULL last, lower position on ties.

    ``scores`` has one row per feature, so the ordering window is bounded by
    the number of columns, not by the data.
    """
    order = Window.orderBy(F.col("score").desc_nulls_last(), F.col("position"))
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "position", "feature", "score")


def best_feature_names(scores: DataFrame, k: int) -> list[str]:
    """Names of the k best features, in their original column order."""
    rows = rank_features(scores, k).select("position", "feature").collect()
    return [r.feature for r in sorted(rows, key=lambda r: r.position)]


def select_k_best(df: DataFrame, features: Sequence[str], label: str, k: int,
                  keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Keep ``keep`` columns, the k best features in column order, and the label."""
    chosen = best_feature_names(chi2_scores(df, features, label), k)
    return df.select(*keep, *[F.col(f"`{c}`") for c in chosen], label), chosen


def score_report(scores: DataFrame, short_names: Mapping[str, str]) -> DataFrame:
    """All scores in column order with display names (long names shortened)."""
    name = F.col("feature")
    for long, short in short_names.items():
        name = F.when(F.col("feature") == F.lit(long), F.lit(short)).otherwise(name)
    return scores.select("position", name.alias("name"), "score")


def long_form(df: DataFrame, key: str, features: Sequence[str], positions: Mapping[str, int],
              label: str) -> DataFrame:
    """One row per (key, feature) with the feature's position, value and the label."""
    entries = ", ".join(f"NAMED_STRUCT('position', {positions[c]}, 'feature', '{c}', "
                        f"'value', CAST({q(c)} AS DOUBLE))" for c in features)
    return df.selectExpr(q(key), f"{q(label)} AS label", f"INLINE(ARRAY({entries}))").select(
        key, "position", "feature", "value", "label")
