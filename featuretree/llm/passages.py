"""Near-duplicate passages that documents share, found through compact windows.

A document is seen as its shingles of five words.  For one hash function the
Cartesian tree over the shingles' hashes has a node for each group of stretches
that have their smallest hash at the same place, so the nodes that are wide
enough stand for all stretches of that length.  Passages that two documents
share have such a place in common under most hash functions.  Its neighbouring
words are the join key, which keeps common phrases from bringing documents
together.  Every document is compared with the first and the last one for each key,
never with all.  As those may hold only the words of the key, documents with a
common key are also grouped by each whole passage around it, and compared with
the first that has the same one.  Passages also count as the same here if they
differ by one word that is changed, added or left out.  All members of such a group are
similar, so the first stands for them.  The stretch between their common places
is then verified by its shingles.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretree.llm.frames import col, free_name
from featuretree.session import materialize

SHINGLE_WORDS = 5
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
# Shingles of the shortest passage.
_LEAST = MIN_WORDS - SHINGLE_WORDS + 1
# How many of these two similar stretches of that length have in common.
_COMMON = math.ceil(2 * _LEAST * MIN_SIMILARITY / (1 + MIN_SIMILARITY) - 1e-9)
# Of two passages that differ by one word, the longer equal part has at least so many words.
_HALF = MIN_WORDS // 2
HASHES = 3
# Shingles on either side of a common place that must be equal too.
MARGIN = 4
_PLACE = "doc long, key long, at int"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACES = re.compile(rb"[^\x20\x09-\x0D]+")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def _shingles(text: bytes) -> np.ndarray:
    """A hash of each five words in a row; letters A to Z count as lower case."""
    digest = xxhash.xxh3_64_intdigest
    words = np.array([digest(w) for w in text.lower().split()], np.uint64)
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return words[:0]
    mixed = words[:n].copy()
    for i in range(1, SHINGLE_WORDS):
        mixed = _mixed(mixed) + words[i:n + i]
    return _mixed(mixed)


def _joined(shingles: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` shingles in a row."""
    if len(shingles) < n:
        return np.zeros(0, np.uint64)
    hashes, width = shingles.astype(np.uint64), 1
    while width < n:
        step = min(width, n - width)  # the two parts may overlap
        hashes = _mixed(hashes[:-step]) + hashes[step:]
        width += step
    return _mixed(hashes)


def window_places(hashes: np.ndarray, width: int) -> list[int]:
    """Places of the smallest hash of all compact windows at least ``width`` wide.

    These are the nodes of the Cartesian tree with so many nodes below them.
    """
    places, open_ = [], [(0, len(hashes))]
    while open_:
        start, end = open_.pop()
        if end - start >= width:
            least = start + int(hashes[start:end].argmin())
            places.append(least)
            open_ += [(start, least), (least + 1, end)]
    return places


def _places(docs: DataFrame) -> DataFrame:
    """``(doc, key, at)``: the places of all compact windows, keyed by the words around them."""
    width = _LEAST - 2 * MARGIN

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.arange(-MARGIN, MARGIN + 1)
        for batch in batches:
            docs, keys, places = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                s = _shingles(text.as_py() or b"")
                if len(s) < width + 2 * MARGIN:
                    continue
                at = np.unique([p for i in range(HASHES) for p in window_places(_mixed(s + np.uint64(i)), width)])
                at = at[(at >= MARGIN) & (at < len(s) - MARGIN)]
                key = np.zeros(len(at), np.uint64)
                for i in around:
                    key = _mixed(key + s[at + i])
                docs.append(np.full(len(at), doc))
                keys.append(key.view(np.int64))
                places.append(at.astype(np.int32))
            if docs:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (docs, keys, places)],
                                                 ["doc", "key", "at"])

    return docs.mapInArrow(find, _PLACE)


def _near(places: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """The numbers below ``n`` from ``before`` below to ``after`` above any of ``places``."""
    near = np.zeros(n, bool)
    found = places[:, None] + np.arange(-before, after + 1)
    near[found[(found >= 0) & (found < n)]] = True
    return np.flatnonzero(near)


def _whole_passages(marked: DataFrame) -> DataFrame:
    """``(doc, key, at, before, after, around)``: equal parts that similar passages around ``places`` can have.

    Those long enough to make passages similar have none of the last three.  The others are half a
    passage long and tell which word stands on either side, and what the passages with this half say.
    """
    half = _HALF - SHINGLE_WORDS + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()),
                                         batch.column("places"), strict=True):
                s, places = _shingles(text.as_py()), places.values.to_numpy()
                long, short = _joined(s, _COMMON), _joined(s, half)
                at = _near(places, _COMMON - MARGIN - 1, -MARGIN, len(long))
                start = _near(places, _LEAST - MARGIN, _LEAST - MARGIN - half + 1, len(short))
                beside = np.pad(s, 1).astype(np.uint32).view(np.int32)
                around = _joined(np.pad(s, (_HALF, _LEAST)), _HALF + _LEAST)[start].view(np.int64)
                none = pa.nulls(len(at), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(at) + len(start), doc)), pa.array(np.concatenate([long[at], short[start]]).view(np.int64)),
                    pa.array(np.concatenate([at + _COMMON // 2, start]).astype(np.int32)),
                    pa.concat_arrays([none, pa.array(beside[start])]), pa.concat_arrays([none, pa.array(beside[start + half + 1])]),
                    pa.concat_arrays([pa.nulls(len(at), pa.int64()), pa.array(around)])],
                    ["doc", "key", "at", "before", "after", "around"])

    return marked.select("doc", "text", "places").mapInArrow(find, f"{_PLACE}, before int, after int, around long")


def gapped_keys(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of passages but for one word, and the places of that word.

    ``starts`` are words at which the part after the gap begins, ``ends`` those at which
    the part before it has ended; that part is the longer one.  Nothing or one word is in the gap,
    and both parts have the same number of words together, one less than a passage.
    """
    n, base = len(shingles), int(_ODD)
    power = np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(base, -1, 2**64), np.uint64)])
    total = np.r_[np.uint64(0), np.cumsum(shingles * power[:n])]

    def part(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((total[end - SHINGLE_WORDS + 1] - total[start]) * inverse[start])

    keys, places = [], []
    for gap in (0, 1):
        for edges, shift, lengths in ((starts, gap, range(SHINGLE_WORDS, _HALF)), (ends, 0, range(_HALF, MIN_WORDS - SHINGLE_WORDS))):
            end, length = (x.ravel() for x in np.meshgrid(edges.astype(np.int64) - shift, np.array(lengths)))
            last = end + gap + MIN_WORDS - 1 - length
            fits = (end >= length) & (last <= n + SHINGLE_WORDS - 1)
            end, length, last = end[fits], length[fits], last[fits]
            keys.append(_mixed(_mixed(part(end - length, end) + length.astype(np.uint64)) + part(end + gap, last)))
            places.append(end)
    return np.concatenate(keys), np.concatenate(places)


def _gapped_passages(edges: DataFrame) -> DataFrame:
    """``(doc, key, at)``: the passages around a word that may differ, keyed by all their other words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, starts, ends in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()),
                                               batch.column("starts"), batch.column("ends"), strict=True):
                keys, at = gapped_keys(_shingles(text.as_py()), starts.values.to_numpy(), ends.values.to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc)), pa.array(keys.view(np.int64)),
                                                  pa.array(at.astype(np.int32))], ["doc", "key", "at"])

    return edges.select("doc", "text", "starts", "ends").mapInArrow(find, _PLACE)


def _regions(requests: DataFrame) -> DataFrame:
    """Shingles of the asked part of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found, last, s = [], None, None
            for text, start, end in zip(texts, batch.column("start").to_pylist(), batch.column("end").to_pylist(), strict=True):
                if (data := text.as_py()) != last:  # requests for one text often follow each other
                    last, s = data, _shingles(data)
                found.append(s[start:end].astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc", "other", "own", "start")),
                                              pa.array(found, pa.binary())], ["doc", "other", "own", "start", "shingles"])

    return requests.mapInArrow(cut, "doc long, other long, own boolean, start int, shingles binary")


def similar_stretches(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Parts of ``a`` in which every stretch of the least length is similar to one of ``b``.

    Two stretches of n shingles with m in common have similarity m / (2n - m).
    Shingles only count as common where both texts run side by side, give or
    take a few words.  The texts are lined up by every shingle of ``a`` and its
    first and last occurrence in ``b``, so ``a`` may repeat a passage.
    """
    n = _LEAST
    if len(a) < n or not len(b):
        return []
    known, first, rank = np.unique(b, return_index=True, return_inverse=True)
    last = len(b) - 1 - np.unique(b[::-1], return_index=True)[1]
    own = np.searchsorted(known, a).clip(max=len(known) - 1)
    own[known[own] != a] = -1

    def enough(common: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(common)])
        return total[n:] - total[:-n] >= _COMMON

    def covered(starts: np.ndarray) -> np.ndarray:
        change = np.zeros(len(a) + 1, np.int64)
        change[:len(starts)] += starts
        change[n:] -= starts
        return np.cumsum(change)[:-1] > 0

    good = np.isin(_joined(a, n), _joined(b, n))  # equal stretches need no lining up
    at = np.flatnonzero(covered(enough(own >= 0) & ~good) & (own >= 0))
    if len(at):
        # Shifts less than three words apart count as one.
        shifts, at = np.concatenate([first[own[at]] - at, last[own[at]] - at]) // 3, np.tile(at, 2)
        order = np.argsort(shifts, kind="stable")
        shifts, begin = np.unique(shifts[order], return_index=True)
        starts = np.maximum(np.minimum.reduceat(at[order], begin) - n + 1, 0)
        ends = np.minimum(np.maximum.reduceat(at[order], begin) + n, len(a))
        span = len(a) + len(b) + 2 * SHINGLE_WORDS  # more than any place
        held = np.sort(rank * span + np.arange(len(b)))
        for shift, start, end in zip((3 * shifts + 1).tolist(), starts.tolist(), ends.tolist(), strict=True):
            part = own[start:end]
            place = part * span + np.clip(np.arange(start, end) + shift, -SHINGLE_WORDS, len(b) + SHINGLE_WORDS)
            after = np.searchsorted(held, np.maximum(place - SHINGLE_WORDS, part * span))
            common = (part >= 0) & (after < len(held)) & (held[after.clip(max=len(held) - 1)] <= place + SHINGLE_WORDS)
            good[start:end - n + 1] |= enough(common)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered(good), [0]]).astype(int)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _verified(pairs: DataFrame) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, start, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for begin, end in similar_stretches(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)):
                    rows.append((doc, other, start + begin, end - begin + SHINGLE_WORDS - 1))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
                    ["doc", "other", "start_word", "n_words"])

    return pairs.mapInArrow(compare, "doc long, other long, start_word int, n_words int")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells documents apart; rows with the same id and text are one document."""
    return F.xxhash64(col(doc_id), col(text))


def shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, other, start_word, n_words)``: passages of ``doc`` that ``other`` has too.

    Passages have at least 50 words, and each 50 in a row share 0.8 of their
    shingles.  ``doc`` and ``other`` are values of :func:`document_key`; of all
    documents with a passage one is only ever ``other``.  Null and short texts
    have no passages.
    """
    texts = docs.select(document_key(doc_id, text).alias("doc"), col(text).alias("text"))
    places = materialize(_places(texts), "window-places")
    here, order = F.struct("doc", "at"), (F.col("doc").bitwiseAND(~0xFFFFFF)).bitwiseOR(F.col("at").bitwiseAND(0xFFFFFF).cast("long"))

    def end(best: Callable[[str], Column], pick: Callable[[str, Column], Column]) -> Column:
        # Two numbers, as a struct as a minimum would make Spark sort all rows.
        return F.struct(best("doc").alias("doc"), pick("at", order).alias("at"))

    # Up to three documents all meet by comparing each with the first and the last.  The ends are
    # stored, so that Spark can split the places of a very common key when it joins them.
    ends = places.groupBy("key").agg(F.count("*").alias("n"), end(F.min, F.min_by).alias("first"), end(F.max, F.max_by).alias("last"))
    ends = materialize(ends.where("n > 1").select("key", (F.col("n") > 3).alias("many"), "first", "last"), "place-ends")
    shared = materialize(places.join(ends, "key").drop("key"), "shared-places")
    # The later document is always the one whose passage counts as repeated.
    pairs = F.explode(F.array(F.struct(here.alias("own"), F.col("first").alias("their")),
                              F.struct(F.col("last").alias("own"), here.alias("their"))))
    marked = shared.where("many").groupBy("doc").agg(F.collect_set("at").alias("places"))  # as many as one text has
    parts = materialize(_whole_passages(texts.join(marked, "doc")), "passage-parts")
    halves = parts.where("before IS NOT NULL")
    # Passages can only differ by a word where an equal half has different neighbours.
    varied = halves.groupBy("key").agg((F.min("before") != F.max("before")).alias("left"),
                                       (F.min("after") != F.max("after")).alias("right")).where("left OR right")
    # Where the words around a half are the same too, the first document stands for the others, which meet it by whole passages.
    last = F.bitwise_not("doc").bitwiseAND(~0xFFFFFF).bitwiseOR(F.col("at").bitwiseAND(0xFFFFFF).cast("long"))
    firsts = halves.join(materialize(varied, "varied-halves"), "key").groupBy("around").agg(
        F.min("doc").alias("doc"), F.array(F.min_by("at", order), F.max_by("at", last)).alias("at"),
        F.max("left").alias("left"), F.max("right").alias("right"))
    edges = firsts.withColumn("at", F.explode("at")).groupBy("doc").agg(  # as many as one text has
        F.collect_set(F.when(F.col("left"), F.col("at"))).alias("starts"),
        F.collect_set(F.when(F.col("right"), F.col("at") + _HALF)).alias("ends"))
    whole = parts.where("before IS NULL").select("doc", "key", "at").union(
        materialize(_gapped_passages(texts.join(edges, "doc")), "gapped-passages"))
    holders = materialize(whole.groupBy("key").agg(end(F.min, F.min_by).alias("their"), F.count("*").alias("n"))
                          .where("n > 1").select("key", "their"), "passage-holders")
    met = (shared.select(pairs.alias("p")).select("p.*")
           .union(whole.join(holders, "key").select(here.alias("own"), "their")).where("own.doc != their.doc")
           .groupBy(F.col("own.doc").alias("doc"), F.col("their.doc").alias("other"))
           .agg(*(f(f"{side}.at").alias(f"{f.__name__}_{side}") for side in ("own", "their") for f in (F.min, F.max))))
    met = materialize(met, "document-pairs")
    reach = MIN_WORDS + SHINGLE_WORDS + (_LEAST - _COMMON + 1) // 2

    def asks(own: bool) -> DataFrame:
        side = "own" if own else "their"
        return met.select("doc", "other", F.lit(own).alias("own"), F.col("doc" if own else "other").alias("wanted"),
                          F.greatest(F.lit(0), F.col(f"min_{side}") - reach).alias("start"),
                          (F.col(f"max_{side}") + reach).alias("end"))

    distinct = texts.withColumnRenamed("doc", "wanted")
    regions = _regions(asks(True).union(asks(False)).join(distinct, "wanted").drop("wanted"))
    pairs = regions.groupBy("doc", "other").agg(
        F.max(F.when(F.col("own"), F.col("start"))).alias("start"),
        F.max(F.when(F.col("own"), F.col("shingles"))).alias("a"), F.max(F.when(~F.col("own"), F.col("shingles"))).alias("b"))
    return _verified(pairs)


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the passages that another document keeps, and without texts left blank by that.

    The columns are those of ``docs``.  Of each group of documents with a
    passage at least one keeps it.
    """
    key, spans = free_name(docs, "_key"), free_name(docs, "_spans")
    found = materialize(shared_passages(docs, doc_id, text), "shared-passages")
    cuts = materialize(found.groupBy(F.col("doc").alias(key)).agg(
        F.collect_set(F.struct("start_word", "n_words")).alias(spans)), "cuts")  # as many as one text has

    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        left = []
        for value, cut in zip(texts.cast(pa.binary()), spans.to_pylist(), strict=True):
            data = value.as_py()
            if cut:
                words = [*(m.start() for m in _SPACES.finditer(data)), len(data)]
                keep, at = [], 0
                for start, n in sorted((s["start_word"], s["n_words"]) for s in cut):
                    keep.append(data[at:max(at, words[start])])
                    at = max(at, words[start + n])
                data = b"".join([*keep, data[at:]])
            left.append(None if data is None else data.decode())
        return pa.array(left, pa.string())

    tagged = docs.withColumn(key, document_key(doc_id, text)).join(cuts, key, "left")
    changed = tagged.withColumn(text, without(col(text), col(spans)))
    return changed.where(col(spans).isNull() | (F.trim(col(text)) != "")).select(*(col(c) for c in docs.columns))
