"""Labels from outcome history.

``history`` holds one row per recorded outcome (a ballot result).  Two ways of
turning it into labels are offered:

* :func:`resolve_labels` gives one label per entity: positive when any row of
  the entity is positive.  It is a single grouped aggregate.
* :func:`resolve_labels_faithful` keeps the older set-based construction:
  every positive row with its repeats, plus the distinct ``(key, outcome)``
  pairs of entities never positive, with SQL ``NOT IN`` semantics.  It can
  emit several rows per entity and loses every negative row when a positive
  row has a NULL key, which is why it is not the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretree.operators.relational import not_in, not_in_null_safe


def category_rows(history: DataFrame, category_col: str, category: str) -> DataFrame:
    """Rows whose category equals ``category`` exactly (NULL never matches)."""
    return history.where(F.col(category_col) == F.lit(category))


def positive_rows(rows: DataFrame, key: str, outcome: str, positive: str) -> DataFrame:
    """Every row whose outcome equals ``positive`` exactly, repeats kept."""
    return rows.where(F.col(outcome) == F.lit(positive)).select(key, outcome)


def never_positive_pairs(rows: DataFrame, key: str, outcome: str, positive: str,
                         null_safe: bool = False) -> DataFrame:
    """Distinct ``(key, outcome)`` pairs of entities with no positive row.

    The pairs are made distinct first, so the anti join only sees one row per
    pair however many repeats the history holds.
    """
    pairs = rows.select(key, outcome).distinct()
    positives = positive_rows(rows, key, outcome, positive)
    if null_safe:
        return not_in_null_safe(pairs, key, positives, key).select(key, outcome)
    return not_in(pairs, key, positives, key).select(key, outcome)


def resolve_labels_faithful(rows: DataFrame, key: str, outcome: str,
                            positive: str = "Y") -> DataFrame:
    """Positive rows with repeats, then never-positive pairs (``NOT IN``)."""
    return positive_rows(rows, key, outcome, positive).unionByName(
        never_positive_pairs(rows, key, outcome, positive))


def resolve_labels(rows: DataFrame, key: str, outcome: str, positive: str = "Y",
                   negative: str = "N") -> DataFrame:
    """One label per non-NULL key: ``positive`` if any row is positive, else ``negative``."""
    hit = F.max(F.when(F.col(outcome) == F.lit(positive), 1).otherwise(0))
    return (rows.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.when(hit == 1, F.lit(positive)).otherwise(F.lit(negative)).alias(outcome)))
