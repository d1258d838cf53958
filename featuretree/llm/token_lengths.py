"""Exact histogram of document lengths in tokens, and what it answers.

The histogram has one row for each length that occurs, so it stays small
whatever the size of the corpus.  Sums over the longer documents then give, for
every context limit, how many documents fit, how many tokens remain when the
others are cut, and which share of the documents is no longer than the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretree.llm import tokens
from featuretree.llm.frames import col, sums_after


def with_token_count(docs: DataFrame, out: str = "n_tokens", text: str = "text",
                     ranks: str | None = None) -> DataFrame:
    """Add the number of tokens of each whole text; a null or empty text has 0."""
    path = ranks or tokens.ranks_file()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokens.encoder(path)
        for batch in batches:
            yield pa.array([len(encode(t.as_py() or "")) for t in batch], pa.int64())

    return docs.withColumn(out, count(col(text)))


def length_histogram(docs: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """``(n_tokens, n_docs)``: how many documents have each length; no rows for no documents."""
    counted = with_token_count(docs.select(col(text).alias("text")), ranks=ranks)
    return counted.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals for every length in the histogram taken as the context limit.

    ``docs_within`` and ``tokens_within`` count the documents no longer than the
    limit, ``docs_cut`` the longer ones, ``tokens_kept`` all tokens left once
    those are cut to the limit, and ``quantile`` is the share of documents
    within the limit.  Between two lengths of the histogram the numbers of
    documents stay as at the lower one (see :func:`answer`).
    """
    mass = histogram.withColumn("n_mass", F.col("n_tokens") * F.col("n_docs"))
    longer = sums_after(mass, "n_tokens", {"n_docs": "docs_cut", "n_mass": "mass_cut"})
    total = histogram.agg(F.sum("n_docs").alias("docs_total"),
                          F.sum(F.col("n_tokens") * F.col("n_docs")).alias("tokens_total"))
    within = F.col("tokens_total") - F.col("mass_cut")
    docs_within = F.col("docs_total") - F.col("docs_cut")
    return longer.crossJoin(F.broadcast(total)).select(  # the totals are one row
        F.col("n_tokens").alias("context_limit"), "n_docs", docs_within.alias("docs_within"),
        within.alias("tokens_within"), "docs_cut",
        (within + F.col("docs_cut") * F.col("n_tokens")).alias("tokens_kept"),
        (docs_within / F.col("docs_total")).alias("quantile"))


def answer(limits: DataFrame, context_limit: int) -> DataFrame:
    """One row of totals for any limit, also one that no document's length equals.

    Below the shortest document all are cut; only an empty histogram returns no row.
    """
    whole = limits.agg(F.max(F.col("docs_within") + F.col("docs_cut")).alias("docs_cut")).where("docs_cut IS NOT NULL")
    none = {c: F.lit(0) for c in limits.columns} | {"context_limit": F.lit(-1), "docs_cut": F.col("docs_cut")}
    below = limits.where(F.col("context_limit") <= context_limit).union(whole.select(*(v.alias(c) for c, v in none.items())))
    last = below.agg(F.max(F.struct(*below.columns)).alias("last")).select("last.*")
    return (last.where(F.col("context_limit").isNotNull())
            .withColumn("tokens_kept", F.col("tokens_within") + F.col("docs_cut") * context_limit)
            .withColumn("context_limit", F.lit(context_limit)))
