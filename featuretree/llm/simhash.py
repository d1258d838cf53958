"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit among the hashes of
the text's word shingles.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked.

Candidates come from a ring of segments.  If two fingerprints differ in at most
``d`` bits over ``m`` segments, then from some segment on every chain of ``l``
consecutive segments differs in at most ``l * d / m`` bits.  The first segments
of such a chain must therefore be equal, which gives the join key, and the
longer chains prune what the key lets through before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretree.llm.components import connected_components
from featuretree.llm.frames import col, free_name
from featuretree.session import materialize

BITS = 64
SEED = 42
# Hashes whose bits are counted at a time.
_RUN = 1 << 16


def _fingerprint(text: bytes, words: int) -> int:
    parts = text.lower().split()  # of bytes: lowers A-Z and splits at the ASCII blanks only
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = sum(np.unpackbits(hashes[i:i + _RUN].view(np.uint8).reshape(-1, 8), axis=1)
               .sum(axis=0, dtype=np.int64) for i in range(0, n, _RUN))
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, out: str = "fingerprint", text: str = "text",
                     shingle_words: int = 3) -> DataFrame:
    """Add the fingerprint of each whole text as a signed long.

    Shingles count as often as they occur.  A text with fewer words is one
    shingle; a null text or one without words has fingerprint 0.
    """
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_fingerprint(t.as_py() or b"", shingle_words)
                            for t in batch.cast(pa.binary())], pa.int64())

    return docs.withColumn(out, simhash(col(text)))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of 2 * max_bits + 1 segments: the most equal bits for the fewest keys."""
    m = 2 * max_bits + 1
    cuts = [BITS * i // m for i in range(m + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _bits_of(value: Column, segment: tuple[int, int]) -> Column:
    shift, width = segment
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1))


def _keys(prints: DataFrame, segments: list[tuple[int, int]], equal: int) -> DataFrame:
    """One row for each fingerprint and start on the ring, with the segments that must be equal."""
    m = len(segments)
    starts = [F.struct(F.lit(s).alias("start"), F.xxhash64(
        F.lit(s), *(_bits_of(F.col("fp"), segments[(s + i) % m]) for i in range(equal))).alias("key"))
        for s in range(m)]
    return prints.select("fp", F.explode(F.array(*starts)).alias("k")).select("fp", "k.*")


def _chain_holds(difference: Column, segments: list[tuple[int, int]], max_bits: int) -> Column:
    """Every chain from the row's start on the ring stays within its share of the bits."""
    m = len(segments)
    apart = [F.bit_count(_bits_of(difference, s)) for s in segments]
    holds = F.lit(False)
    for s in range(m):
        within, total = F.col("start") == s, F.lit(0)
        for length in range(1, m + 1):
            total = total + apart[(s + length - 1) % m]
            within = within & (total <= length * max_bits // m)
        holds = holds | within
    return holds


def fingerprint_links(prints: DataFrame, max_bits: int = 2, bucket_rows: int = 256) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fp`` at most ``max_bits`` (1 or 2) bits apart.

    Fingerprints are compared in pairs where at most ``bucket_rows`` share a
    key.  In a fuller bucket each is linked to every value one bit away from it
    instead: two fingerprints at most two bits apart have such a neighbour in
    common, and all that share one are linked to the smallest of them.  These
    links grow with the bucket, not with its square, so not every close pair is
    returned, but a chain of links joins the two of each.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    segments = _segments(max_bits)
    keyed = materialize(_keys(prints, segments, max_bits), "simhash-keys")
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["start", "key"])
    few = shared.where(F.col("n") <= bucket_rows).drop("n")
    pairs = (few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["start", "key"])
             .where(F.col("a") < F.col("b"))
             .where(_chain_holds(F.col("a").bitwiseXOR(F.col("b")), segments, max_bits))
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
             .select("a", "b"))
    many = shared.where(F.col("n") > bucket_rows).select("fp").distinct()
    return pairs.union(_neighbour_links(many, max_bits)).distinct()


def _neighbour_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``prints`` through values that several of them are one bit away from."""
    flips = [F.lit(0)] + [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(BITS)]
    near = prints.select("fp", F.explode(F.array(*(F.col("fp").bitwiseXOR(f.cast("long"))
                                                   for f in flips))).alias("hub"))
    if max_bits == 1:  # one bit apart: the hub is itself a fingerprint
        near = near.join(prints.withColumnRenamed("fp", "hub"), "hub", "left_semi")
    first = near.groupBy("hub").agg(F.min("fp").alias("a"), F.max("fp").alias("z")).where("a < z")
    return near.join(first.select("hub", "a"), "hub").where("a < fp").select("a", F.col("fp").alias("b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included; null ids are passed over unless a component has no other.
    """
    prints = materialize(with_fingerprint(docs.select(col(doc_id).alias("doc_id"), col(text).alias("_text")),
                                          "fingerprint", "_text", shingle_words)
                         .select("doc_id", "fingerprint"), "fingerprints")
    return prints.join(_component_ids(prints, max_bits), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def _component_ids(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, component_id)`` of all distinct fingerprints."""
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "first-ids")
    links = fingerprint_links(firsts.select(F.col("fingerprint").alias("fp")), max_bits)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(ids, "root").select("fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Of rows that share this id one stays.  The columns are those of ``docs``.
    """
    # Fingerprints are stored without the texts; a hash of id and text leads back to the rows.
    row = F.xxhash64(col(doc_id), col(text))
    texts = docs.select(col(doc_id).alias("doc_id"), row.alias("row"), col(text).alias("_text"))
    prints = materialize(with_fingerprint(texts, "fingerprint", "_text", shingle_words).drop("_text"), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"))
    firsts = materialize(firsts, "first-rows")
    links = fingerprint_links(firsts.select(F.col("fingerprint").alias("fp")), max_bits)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    key, copy = free_name(docs, "_key"), free_name(docs, "_copy")
    kept = materialize(firsts.join(roots, "fingerprint", "left")
                       .groupBy(F.coalesce("root", "fingerprint").alias("root")).agg(F.min("first").alias("first"))
                       .select(F.col("first.row").alias(key)), "kept-rows")
    found = docs.withColumn(key, row).join(kept, key, "left_semi")
    # Only rows equal in id and text are still together.
    return (found.withColumn(copy, F.row_number().over(Window.partitionBy(key).orderBy(key))).where(col(copy) == 1)
            .select(*(col(c) for c in docs.columns)))
