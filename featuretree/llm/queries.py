"""Corpus jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.llm import alignment, compression, divergence, licenses, mixing, packing, passages, quantisation, shards, simhash, token_lengths, warc
from featuretree.llm.frames import read_table
from featuretree.session import materialize, new_table_path


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    measured = materialize(divergence.with_measures(docs).drop("text"), "quality-measures")
    judged = divergence.with_verdict(measured, divergence.language_references(measured))
    return judged.select("doc_id", *(F.col("measures")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "char_distance", "word_distance", "kept")))


def token_length_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document length as context limit: documents and tokens within, cut and kept."""
    docs = read_table(spark, base_dir, "documents")
    return token_lengths.context_limits(materialize(token_lengths.length_histogram(docs), "token-lengths"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents in random order, repeated so that large sources weigh less than their size."""
    docs = read_table(spark, base_dir, "documents")
    sizes = materialize(mixing.source_sizes(docs), "source-sizes")
    return mixing.mix(docs, mixing.repetition_rates(sizes, mixing.flattened_weights(sizes)))


def shuffled_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies after a global shuffle into 16 shards, and with one shard more."""
    docs = read_table(spark, base_dir, "documents")
    path = new_table_path(spark, "shards")
    shards.write_shards(docs, path, n_shards=16)
    text = F.coalesce("row.text", F.lit(""))
    return shards.read_shards(spark, path, docs.schema).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), shards.shard_of(F.col("row.doc_id"), 17).alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, base_dir, "documents"), capacity=2048)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each document is good, learnt from the labels of two thirds of the ids."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = compression.sample_labels(read_table(spark, base_dir, "labels").where(~held_out), "doc_id", "quality")
    # A bounded sample, so it can go to every task instead of the texts to the labels.
    model = compression.fit(docs.join(F.broadcast(labels), "doc_id"), label="quality")
    return compression.with_score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's capture after a round trip through web archives that hold equal payloads once."""
    path = new_table_path(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), path)
    found = warc.captures(warc.read_archives(spark, path)).select(
        F.expr("try_cast(metadata[0].fields['page-id'] AS bigint)").alias("page_id"), "response.record_id",
        "response.refers_to", "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"))
    found = materialize(found, "captures")
    holders = found.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("_page"),
                           F.col("payload_bytes").alias("_bytes")).where(F.col("record_type") == "response")
    return found.join(holders, "refers_to", "left").select(
        "page_id", F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("_page").alias("refers_to"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates, and whether it stands for its group."""
    found = quantisation.near_duplicates(read_table(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of each document that another document has too, with that document's id."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = materialize(passages.shared_passages(docs), "shared-passages")
    ids = materialize(docs.select(passages.document_key().alias("doc"), "doc_id").distinct(), "document-keys")
    return (found.join(ids, "doc").join(ids.select(F.col("doc").alias("other"), F.col("doc_id").alias("other_doc_id")), "other")
            .select("doc_id", "start_word", "n_words", "other_doc_id"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far two tokenizers cut each document alike, and how usual its pairs of overlapping tokens are."""
    found = alignment.align(read_table(spark, base_dir, "documents"))
    found = materialize(found.withColumn("groups_sha256", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(""))
                        .drop("groups"), "aligned-tokens")
    counts = materialize(alignment.pair_counts(found), "token-pair-counts")
    return alignment.with_link_counts(found, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document names or quotes, with the places of the common short phrases."""
    found = licenses.document_licenses(licenses.notice_places(read_table(spark, base_dir, "documents")))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), F.col("first_phrase").alias("first_word"),
                        F.col("last_phrase").alias("last_word"), F.col("phrase_labels").alias("base_labels"), "labels", "score")
