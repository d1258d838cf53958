"""Per-entity rollups: active periods and summed measures.

The aggregate runs in two levels.  The first groups by ``(key, period)``, so
the rows of one very active entity spread over as many reducers as it has
periods and are combined map-side before any shuffle.  The second groups the
now-small per-period rows by key; each map task then holds at most one partial
row per key.  Counting the non-NULL periods of the first level gives the exact
distinct-period count without a separate distinct aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entity_rollup(stacked: DataFrame, key: str, period: str,
                  measures: Sequence[tuple[str, str]], periods_name: str) -> DataFrame:
    """One row per distinct key: distinct non-NULL periods and measure sums.

    ``measures`` lists ``(input column, output name)`` pairs in output order.
    Sums skip NULLs and are NULL when every value is NULL; repeated rows are
    summed each time they occur.
    """
    per_period = stacked.groupBy(key, period).agg(
        *[F.sum(src).alias(f"_m{i}") for i, (src, _) in enumerate(measures)])
    return per_period.groupBy(key).agg(
        F.count(period).alias(periods_name),
        *[F.sum(f"_m{i}").alias(out) for i, (_, out) in enumerate(measures)])


def period_span(stacked: DataFrame, key: str, period: str) -> DataFrame:
    """Distinct periods, first and last period per key."""
    per_period = stacked.select(key, period).distinct()
    return per_period.groupBy(key).agg(
        F.count(period).alias("years_active"),
        F.min(period).alias("first_year"),
        F.max(period).alias("last_year"))
