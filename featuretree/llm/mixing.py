"""Mixing sources to target weights by repeating documents at random.

Each source gets a mean repetition rate that brings its share of all text bytes
to the target.  Every document draws its own number of copies, which may be
none, from the Poisson distribution with that mean: a hash of its id is a point
between 0 and 1, and the distribution is inverted at that point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from featuretree.llm.frames import col, free_name, unit_hash
from featuretree.session import materialize


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``(source, n_bytes)``: how much text each source has; documents without text count one byte."""
    size = F.coalesce(F.octet_length(col(text)), F.lit(0)) + 1
    return docs.groupBy(col(source).alias("source")).agg(F.sum(size).alias("n_bytes"))


def flattened_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``(source, weight)``: sizes to a power below 1, which lifts small sources and lowers large ones."""
    return sizes.select("source", F.pow("n_bytes", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``(source, rate)`` that turns the sizes into the weights while the total stays the same.

    Weights need not sum to 1.  A source without a weight has rate 0.
    """
    both = sizes.join(weights.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source")), "left")
    both = both.select("source", "n_bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = both.agg(F.sum("n_bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    return both.crossJoin(F.broadcast(total)).select(  # the totals are one row
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("all_bytes"),
                                          F.col("all_weight") * F.col("n_bytes")), F.lit(0.0)).alias("rate"))


def _cumulative(rate: float) -> np.ndarray:
    """Chances of at most 0, 1, 2, ... copies, as far as a double tells them from 1."""
    k = np.arange(1, int(rate + 12 * np.sqrt(rate)) + 30)
    steps = np.concatenate([[0.0], np.log(rate) - np.log(k)]) if rate > 0 else np.array([0.0])
    return np.minimum(np.cumsum(np.exp(np.cumsum(steps) - rate)), 1.0)


@F.arrow_udf(ArrayType(DoubleType()))
def _copy_chances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for rates in batches:
        yield pa.array([_cumulative(r) for r in rates.to_pylist()], pa.list_(pa.float64()))


def mix(docs: DataFrame, rates: DataFrame, doc_id: str = "doc_id", source: str = "source",
        seed: int = 0) -> DataFrame:
    """Copies of the rows of ``docs`` in random order, each source at its rate in ``rates``.

    Columns are those of ``docs`` and ``copy``, which counts a row's copies from
    1 and gets underscores if ``docs`` has that name.  Rows with the same id
    have the same number of copies if their source has one rate.
    """
    copy, place = free_name(docs, "copy"), free_name(docs, "_place")
    # Stored, so that the planner knows its size and can spare the documents a shuffle by source.
    chances = materialize(rates.select(F.col("source").alias("_rated"), _copy_chances("rate").alias("_chances")),
                          "copy-chances")
    drawn = docs.join(chances, col(source).eqNullSafe(F.col("_rated")))
    point = unit_hash(F.lit(seed), col(doc_id))
    count = F.size(F.filter("_chances", lambda chance: chance <= point))
    copies = (drawn.withColumn("_count", count).where("_count > 0")
              .select(*(col(c) for c in docs.columns), F.explode(F.sequence(F.lit(1), "_count")).alias(copy)))
    placed = copies.withColumn(place, F.xxhash64(F.lit(seed), col(doc_id), copy, F.monotonically_increasing_id()))
    return placed.repartition(col(place)).sortWithinPartitions(place).drop(place)
