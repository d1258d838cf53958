"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
stored before the next stage reads it.  All but the last keep the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.llm import divergence, mixing, packing, passages, simhash
from featuretree.llm.frames import read_table
from featuretree.session import materialize


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return divergence.keep_typical(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with fingerprints at most two bits apart."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that another one keeps; n_chars follows the text."""
    left = passages.cut_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated at random so that large sources weigh less than their size, in random order."""
    sizes = materialize(mixing.source_sizes(docs), "source-sizes")
    mixed = mixing.mix(docs, mixing.repetition_rates(sizes, mixing.flattened_weights(sizes)))
    return mixed.select(mixed.columns[:len(docs.columns)])


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2,048."""
    return packing.pack(docs, capacity=2048, with_ids=True)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
