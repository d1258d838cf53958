"""Packing documents into as few token sequences of a fixed length as possible.

The plan is made from the histogram of lengths, which has no more rows than a
sequence has tokens, so it costs the same for any corpus.  Following Martello
and Toth, sets of documents that provably do as well as any other choice are
fixed first; the rest goes best-fit, longest first.  Documents of one length are
interchangeable, so each then finds its place by its rank among them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuretree.llm import tokens
from featuretree.llm.frames import col
from featuretree.session import materialize

# A bin's content as (length, how many of it), and how many bins have this content.
Bins = list[tuple[tuple[tuple[int, int], ...], int]]


def fix_dominating(counts: Counter[int], capacity: int) -> Bins:
    """Take out of ``counts`` the sets that dominate all others with the same longest item.

    An item's best partner is the longest that fits beside it.  The two dominate
    if they fill the bin, or if no two smaller items fit beside the first: then
    any other content can be exchanged for the partner.  An item that nothing
    fits beside stays alone.
    """
    fixed: Bins = []
    lengths = sorted(counts)
    for long in reversed(lengths.copy()):
        while counts[long]:
            room = capacity - long
            own = counts[long] > 1
            while lengths and not counts[lengths[0]]:
                del lengths[0]
            at = bisect_right(lengths, room) - 1
            while at >= 0 and (not counts[lengths[at]] or lengths[at] == long and not own):
                at -= 1
            if at < 0:
                fixed.append((((long, 1),), counts[long]))
                counts[long] = 0
                break
            partner, least = lengths[at], lengths[0]
            second = least if counts[least] > 1 else next((x for x in lengths[1:] if counts[x]), capacity)
            if partner != room and least + second <= room:
                break
            if partner == long:
                fixed.append((((long, 2),), n := counts[long] // 2))
                counts[long] -= 2 * n
            else:
                n = min(counts[long], counts[partner])
                if partner != room and partner == least:  # keep the test for two smaller items true
                    n = min(n, max(1, counts[partner] - 1))
                fixed.append((((long, 1), (partner, 1)), n))
                counts[long] -= n
                counts[partner] -= n
    return fixed


def best_fit(counts: Mapping[int, int], capacity: int) -> Bins:
    """Longest first, each into the fullest bin with room for it; equal bins are filled together."""
    bins: dict[int, Bins] = defaultdict(list)  # by the room left
    rooms: list[int] = []

    def put(room: int, content: tuple[tuple[int, int], ...], n: int) -> None:
        if n:
            if not bins[room]:
                insort(rooms, room)
            bins[room].append((content, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            content, n = bins[room].pop() if at < len(rooms) else ((), left)
            if at < len(rooms) and not bins[room]:
                del rooms[at]
            each = room // length
            full = min(n, left // each)
            put(room - each * length, (*content, (length, each)), full)
            left -= full * each
            if full < n and left:  # fewer than a bin takes
                put(room - left * length, (*content, (length, left)), 1)
                full, left = full + 1, 0
            if content:
                put(room, content, n - full)
    return [b for found in bins.values() for b in found]


def plan(lengths: Mapping[int, int], capacity: int) -> pa.Table:
    """Where documents go: runs of ranks among those of one length, and the sequences they fill."""
    counts = Counter({k: n for k, n in lengths.items() if n})
    rows, rank, sequence = [], Counter(), 0
    for content, n in fix_dominating(counts, capacity) + best_fit(+counts, capacity):
        offset = 0
        for length, each in content:
            rows.append((length, rank[length], rank[length] + n * each, sequence, each, offset))
            rank[length] += n * each
            offset += length * each
        sequence += n
    names = ("length", "from_rank", "to_rank", "sequence", "each", "at")
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table({k: pa.array(v, pa.int64()) for k, v in zip(names, columns, strict=True)})


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048,
                 ranks: str | None = None, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and a final 0, cut into pieces of ``capacity`` from the end.

    So only a document's first piece can be shorter.  A null text counts as
    empty.  ``rank`` numbers the pieces of one length within a ``part`` of the
    result.  ``ids`` holds the ids themselves if asked for.
    """
    path = ranks or tokens.ranks_file()
    key = docs.schema[doc_id].dataType.simpleString()
    kind = (f"`{doc_id}` {key}, piece int, start long, length long, ids_crc32 long, rank long"
            + ", ids array<int>" * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = tokens.marked_encoder(path), Counter()
        for batch in batches:
            for at in range(0, len(batch), 512):  # long texts have many ids
                rows, owner, ids = [], [], []
                for i, t in enumerate(batch.column(1)[at:at + 512]):
                    own = np.array([*encode(t.as_py() or ""), 0], "<u4")
                    first = len(own) % capacity or capacity
                    for piece, end in enumerate(range(first, len(own) + 1, capacity)):
                        start = max(0, end - capacity)
                        rows.append((piece, start, end - start, zlib.crc32(own[start:end].tobytes()), seen[end - start]))
                        seen[end - start] += 1
                        owner.append(at + i)
                        if with_ids:
                            ids.append(own[start:end].astype(np.int32))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.int64()] * 4), strict=True)]
                columns = [batch.column(0).take(pa.array(owner)), *columns]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                names = [doc_id, "piece", "start", "length", "ids_crc32", "rank", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    return docs.select(col(doc_id), col(text)).mapInArrow(cut, kind).withColumn("part", F.spark_partition_id())


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048,
         ranks: str | None = None, with_ids: bool = False) -> DataFrame:
    """All pieces of all documents with their ``sequence_id`` and ``offset`` there.

    Offsets of a sequence run from 0 without gaps.  An empty table gives no rows.
    """
    # Stored, so that ranks stay the same when lost tasks run again.
    pieces = materialize(token_pieces(docs, doc_id, text, capacity, ranks, with_ids), "token-pieces")
    counts = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    lengths = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}  # capacity rows at most
    places = F.broadcast(docs.sparkSession.createDataFrame(plan(lengths, capacity)))  # bounded likewise
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    ranked = pieces.join(starts, ["length", "part"]).withColumn("_rank", F.col("_start") + F.col("rank"))
    nth = F.col("_rank") - F.col("from_rank")
    return (ranked.join(places, "length").where((F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank")))
            .select(col(doc_id), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
                    *(["ids"] if with_ids else [])))
