"""Which tokens of two vocabularies cover the same bytes of a text.

Both tokenizers cut a text into stretches of bytes.  Where both have a cut, a
group ends: its tokens on either side spell the same bytes.  To find those
places the shorter list of token ends is looked up in the longer one by a
galloping search.  The ranks it finds also say which tokens overlap, as every
token reaches from the rank of the end before it to that of its own end.

Overlaps are counted over the corpus by pair of ids.  The counts say which
token of the other vocabulary usually stands for a token, which is what moving
embeddings or probabilities between two models needs.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretree.llm import tokens
from featuretree.llm.frames import col

# A piece vocabulary writes a space as this character.
_SPACE_MARK = "▁"
# Id pairs whose counts are in a worker's memory at a time.
SLICE_PAIRS = 4 << 20
# Tokens after which a batch of results is handed on.
_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """``encode`` gives the ids of a space and the text; ``entries`` the bytes of each id."""
    encode: Callable[[str], list[int]]
    entries: list[bytes]
    sizes: np.ndarray


@cache
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary from its file of ranks."""
    encode, entries = tokens.encoder(path), tokens.entries(path)
    return Vocabulary(lambda text: encode(" " + text), entries, np.array([*map(len, entries)], np.int64))


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A piece vocabulary, which puts a space before the text by itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    entries = [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace(_SPACE_MARK, " ").encode()
               for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))]
    return Vocabulary(model.encode, entries, np.array([*map(len, entries)], np.int64))


def gallop(wanted: np.ndarray, ends: np.ndarray, run: int = 512) -> np.ndarray:
    """The first place in ``ends`` that is not below each of ``wanted``; both rise, and end alike.

    Every ``run`` values go on from where the last ones ended, with steps that
    double until they have passed the last value, then by halves in between.
    """
    places, low = [], 0
    for at in range(0, len(wanted), run):
        part = wanted[at:at + run]
        step, high = len(part), low + len(part)
        while high < len(ends) and ends[high - 1] < part[-1]:
            step *= 2
            high += step
        places.append(low + np.searchsorted(ends[low:high], part))
        low = places[-1][-1]
    return np.concatenate(places)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Last tokens of each group in ``a`` and ``b``, then the places of all overlapping tokens."""
    if len(ends_a) > len(ends_b):
        cuts_b, cuts_a, b, a = overlaps(ends_b, ends_a)
        return cuts_a, cuts_b, a, b
    rank = gallop(ends_a, ends_b)
    shared = ends_b[rank] == ends_a
    first = np.zeros_like(rank)
    first[1:] = rank[:-1] + shared[:-1]
    n = rank - first + 1
    a = np.repeat(np.arange(len(n)), n)
    b = np.arange(len(a)) + np.repeat(first - (np.cumsum(n) - n), n)
    return np.flatnonzero(shared), rank[shared], a, b


def _spelled(*vocabularies: Vocabulary) -> np.ndarray:
    """The digits of every id of both, each followed by a comma, by what ends the first side, and the second."""
    return np.array([b"%d%c" % (i, mark) for v in vocabularies for mark in b",|;" for i in range(len(v.sizes))])


def _written(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, size_a: int, size_b: int,
             names: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group, first those of ``a``."""
    before_a, before_b = np.zeros(len(a) + 1, np.int64), np.zeros(len(b) + 1, np.int64)
    before_a[cuts_a + 1] = np.diff(cuts_b, prepend=-1)
    before_b[0] = cuts_a[0] + 1
    before_b[cuts_b[:-1] + 1] = np.diff(cuts_a)
    order = np.empty(len(a) + len(b), np.int64)
    for ids, before, cuts, ending in ((a, before_a, cuts_a, size_a), (b + 3 * size_a, before_b, cuts_b, 2 * size_b)):
        ids = ids.copy()
        ids[cuts] += ending
        order[np.arange(len(ids)) + np.cumsum(before[:-1])] = ids
    return names[order].tobytes().translate(None, b"\0")[:-1]  # shorter ones are padded with zeros


def align(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """How the tokens of each text meet: ``(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, links)``.

    ``a`` is the byte-level and ``b`` the piece vocabulary in ``folder``, by
    default TOKENIZER_DIR.  ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds the distinct pairs of overlapping tokens, each with the first
    id in the upper and the second in the lower 32 bits, and ``links`` how often
    each occurs.  A text that is null or empty, or that a vocabulary
    doesn't spell byte by byte, has no tokens and an empty text for groups.
    Repeated rows are aligned like any others, and an empty table gives no rows.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    paths = tokens.ranks_file(folder), os.path.join(folder, "piece_bpe_32k.model")
    key = docs.schema[doc_id].dataType.simpleString()
    kinds = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
             "pairs": pa.list_(pa.int64()), "links": pa.list_(pa.int32())}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        va, vb = byte_vocabulary(paths[0]), piece_vocabulary(paths[1])
        names, none = _spelled(va, vb), np.zeros(0, np.int64)

        def one(text: str | None) -> tuple:
            found = [(v, v.encode(text)) for v in (va, vb)] if text else []
            if not text or any(b"".join(map(v.entries.__getitem__, ids)) != b" " + text.encode() for v, ids in found):
                return 0, 0, 0, 0, b"", none, none
            a, b = (np.array(ids, np.int64) for _, ids in found)
            cuts_a, cuts_b, at_a, at_b = overlaps(np.cumsum(va.sizes[a]), np.cumsum(vb.sizes[b]))
            pairs, links = np.unique(a[at_a] << 32 | b[at_b], return_counts=True)
            return (len(a), len(b), len(cuts_a), len(at_a),
                    _written(a, b, cuts_a, cuts_b, len(va.entries), len(vb.entries), names), pairs, links)

        for batch in batches:
            found, start, held = [], 0, 0
            for at, text in enumerate(batch.column(1), 1):
                found.append(one(text.as_py()))
                held += found[-1][0]
                if held >= _BATCH_TOKENS or at == len(batch):
                    columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds.values(), strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, at - start), *columns], [doc_id, *kinds])
                    found, start, held = [], at, 0

    return docs.select(col(doc_id), col(text)).mapInArrow(
        rows, f"`{doc_id}` {key}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, links array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: documents that hold each pair, and whether no other with the same first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = counts.withColumn("first", F.shiftright("pair", 32))
    most = counts.groupBy("first").agg(F.max("count").alias("most"))
    return counts.join(most, "first").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, counts: DataFrame, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """Add ``n_best``, the links whose pair is the best for its first id, and ``count_sum`` over all links.

    The counts go to the workers in slices of about ``slice_pairs``, one after
    the other, so memory stays the same however many pairs a corpus has.
    """
    names = aligned.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema) + ", n_best long, count_sum long"
    slices = max(1, math.ceil(counts.count() / slice_pairs))
    found = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(slices):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i).toArrow().sort_by("pair")
        # A last entry above all pairs, so that every search ends at one.
        pair = np.append(part.column("pair").to_numpy(), np.iinfo(np.int64).max)
        values = [np.append(part.column(c).to_numpy(), 0).astype(np.int64) for c in ("best", "count")]
        found = found.mapInArrow(_adder(names, pair, values), schema)
    return found


def _adder(names: list[str], pair: np.ndarray, values: list[np.ndarray]) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, links = (batch.column(c).flatten().to_numpy() for c in ("pairs", "links"))
            ends = np.cumsum(batch.column("pairs").value_lengths().to_numpy())
            at = np.searchsorted(pair, own)
            known = np.where(pair[at] == own, links, 0)
            sums = []
            for name, value in zip(("n_best", "count_sum"), values, strict=True):
                total = np.concatenate([[0], np.cumsum(known * value[at])])
                sums.append(pa.array(batch.column(name).to_numpy() + np.diff(total[ends], prepend=0)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *sums], [*names, "n_best", "count_sum"])

    return add
