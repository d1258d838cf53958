"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products.  With one more component, which brings all vectors
of a block to the same norm, a higher product means a smaller distance, so a
cover tree can hold the vectors.  Each of its nodes covers its vectors within a
radius, level by level, and that bounds their scores for any anchor.  A search
leaves out nodes whose scores lie outside the window it asks for, goes through
the rest from the highest bound down, and computes the scores there exactly.

The vectors are dealt out in blocks with a tree each, and every anchor asks
every block.  Components are rounded down to whole steps first, so scores are
exact whole numbers up to 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretree.llm.frames import col
from featuretree.session import materialize

BLOCK_ROWS = 4096
CHUNK_ANCHORS = 8192
_LEAF = 16
_TREE = ("centres", "radii", "starts", "ends", "children", "n_children")


@dataclass(frozen=True)
class CoverTree:
    """Nodes level by level; each covers the points from its start to its end, all within its radius of its centre."""
    centres: np.ndarray
    radii: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    children: np.ndarray  # the first child; the others follow it
    n_children: np.ndarray


def _one_norm(vectors: np.ndarray) -> np.ndarray:
    norms = (vectors * vectors).sum(1)
    return np.column_stack([vectors, np.sqrt(norms.max() - norms)])


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, CoverTree]:
    """The order in which a tree has the rows of ``vectors``, and the tree; every level has half the radius of the last."""
    x = _one_norm(vectors)
    order, nodes = np.arange(len(x)), []

    def distances(points: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(((x[points] - x[centre]) ** 2).sum(1), 0))

    nodes.append([0, float(distances(order, 0).max()), 0, len(x), 0, 0])
    for node in nodes:  # grows meanwhile
        centre, radius, start, end, *_ = node
        if end - start <= _LEAF or radius == 0:
            continue
        node[4], rest, at, nearest = len(nodes), order[start:end].copy(), start, centre
        while len(rest):
            far = distances(rest, nearest)
            inside = far <= radius / 2
            own = rest[inside]
            order[at:at + len(own)] = own
            nodes.append([nearest, float(far[inside].max()), at, at + len(own), 0, 0])
            at, rest = at + len(own), rest[~inside]
            nearest = rest[0] if len(rest) else centre
        node[5] = len(nodes) - node[4]
    centres, *rest = (np.array(c) for c in zip(*nodes, strict=True))
    return order, CoverTree(np.argsort(order)[centres], *rest)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def best_in_windows(tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, allowed: np.ndarray,
                    low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """For each window from ``low`` to ``high`` the ``k`` allowed points with the highest scores: (window, point, score).

    Of equal scores the smaller id comes first.
    """
    norm = float((query * query).sum() + (vectors * vectors).sum(1).max())
    nodes, leaves, bounds = np.array([0]), [], []
    while len(nodes):
        distance = np.sqrt(np.maximum(norm - 2 * (vectors[tree.centres[nodes]] @ query), 0))
        upper = (norm - np.maximum(distance - tree.radii[nodes], 0) ** 2) / 2 + 1e-9 * norm
        lower = (norm - (distance + tree.radii[nodes]) ** 2) / 2 - 1e-9 * norm
        meets = (upper >= low.min()) & (lower <= high.max())
        nodes, upper = nodes[meets], upper[meets]
        leaf = tree.n_children[nodes] == 0
        leaves.append(nodes[leaf])
        bounds.append(upper[leaf])
        inner = nodes[~leaf]
        nodes = _ranges(tree.children[inner], tree.n_children[inner])
    leaves, bounds = np.concatenate(leaves), np.concatenate(bounds)
    first = np.argsort(-bounds, kind="stable")
    leaves, bounds = leaves[first], bounds[first]
    found = [(np.zeros(0, np.int64), np.zeros(0))] * len(low)
    at, step = 0, 64
    while at < len(leaves):
        some = leaves[at:at + step]
        points = _ranges(tree.starts[some], tree.ends[some] - tree.starts[some])
        points = points[allowed[points]]
        scores = vectors[points] @ query
        for w in range(len(low)):
            inside = (scores >= low[w]) & (scores <= high[w])
            p, s = (np.concatenate(c) for c in zip(found[w], (points[inside], scores[inside]), strict=True))
            best = np.lexsort((ids[p], -s))[:k]
            found[w] = p[best], s[best]
        at, step = at + step, 2 * step
        if at < len(leaves) and all(len(s) == k and s[-1] > bounds[at] for _, s in found):
            break
    return [(w, int(p), int(s)) for w, pair in enumerate(found) for p, s in zip(*pair, strict=True)]


def _trees(rows: DataFrame) -> DataFrame:
    """One row for each length and block of vectors, with its rows in the order of their tree."""
    def build(key: tuple, block: pa.Table) -> pa.Table:
        vectors = block.column("vector").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        order, tree = cover_tree(vectors.astype(np.float64))
        columns = {c: block.column(c).to_numpy()[order] for c in ("row", "id", "label")}
        columns |= {"vectors": vectors[order].ravel()} | {c: getattr(tree, c) for c in _TREE}
        return pa.table({"length": [key[0].as_py()], "block": [key[1].as_py()]} | {c: [v] for c, v in columns.items()})

    kinds = ", ".join(f"{c} array<{'double' if c == 'radii' else 'long'}>" for c in ("row", "id", "label", "vectors", *_TREE))
    return rows.groupBy("length", "block").applyInArrow(build, f"length long, block long, {kinds}")


def _search(same_label: bool, k: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Ask one block for the anchors of a chunk."""
    def search(key: tuple, trees: pa.Table, asks: pa.Table) -> pa.Table:
        found = []
        if len(trees) and len(asks):
            held = {c: trees.column(c).combine_chunks().flatten().to_numpy() for c in ("row", "id", "label", "vectors", *_TREE)}
            vectors = held["vectors"].reshape(len(held["row"]), -1).astype(np.float64)
            tree = CoverTree(*(held[c] for c in _TREE))
            names = ("row", "label", "vector", "low", "high")
            for row, label, *rest in zip(*(asks.column(c).to_pylist() for c in names), strict=True):
                own = held["label"] == label
                allowed = own & (held["row"] != row) if same_label else ~own
                query, low, high = (np.array(v, np.float64) for v in rest)
                found += [(row, w, int(held["id"][p]), s)
                          for w, p, s in best_in_windows(tree, vectors, held["id"], query, allowed, low, high, k)]
        columns = zip(*found, strict=True) if found else [()] * 4
        return pa.table({c: pa.array(v, pa.int64()) for c, v in zip(("row", "window", "id", "score"), columns, strict=True)})

    return search


def _ask(trees: DataFrame, anchors: DataFrame, blocks: int, chunks: int, same_label: bool, k: int) -> DataFrame:
    """``(row, window, id, score, rank)``: the ``k`` best rows for each window from ``low`` to ``high`` of each anchor."""
    keys = ["length", "block", "chunk"]
    asked = anchors.withColumns({"chunk": F.pmod(F.xxhash64("row"), F.lit(chunks)),
                                 "block": F.expr(f"explode(sequence(0L, {blocks - 1}L))")})
    held = trees.withColumn("chunk", F.expr(f"explode(sequence(0L, {chunks - 1}L))"))
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _search(same_label, k), "row long, window long, id long, score long")
    best = Window.partitionBy("row", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
         steps: int = 256, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``is_anchor``.

    An anchor's positives are the best other rows of its label, and a positive's
    negatives the best rows of other labels whose score lies between the two
    percentages ``window`` of its own.  Ties go to the smaller id.  Components
    count in whole steps of 1 / ``steps``, rounded down.

    Rows without an id or a label, and those whose vector is null, empty, or holds
    anything but finite numbers, take no part.  Vectors only meet others of the same length.
    Repeated rows are rows of their own.  An anchor without positives, or a
    positive without negatives, gives no rows, like an empty table.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), col(vec_id).cast("long").alias("id"),
                          col(label).cast("long").alias("label"), col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where(usable)
    rows = materialize(rows.withColumns({"vector": F.transform("vector", lambda v: F.floor(v * steps)),
                                         "length": F.size("vector").cast("long")}), "scored-vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, chunks = max(1, math.ceil(n / block_rows)), max(1, math.ceil(n_anchors / CHUNK_ANCHORS))
    trees = materialize(_trees(rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))), "cover-trees")
    anchors = rows.where("anchor").select("row", "id", "label", "vector", "length")
    everything = {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    near = materialize(_ask(trees, anchors.withColumns(everything), blocks, chunks, True, positives)
                       .withColumns({"low": F.col("score") * window[0] / 100, "high": F.col("score") * window[1] / 100})
                       .where("low <= high"), "positives")
    # As many windows as an anchor has positives, in the order of their scores.
    windows = near.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score", "low", "high"))).alias("near"))
    asks = anchors.join(windows, "row").withColumns({"low": F.col("near.low"), "high": F.col("near.high")})
    found = _ask(trees, asks.drop("near", "id"), blocks, chunks, False, negatives)
    positive = F.get("near", F.col("window").cast("int"))
    return found.withColumnRenamed("id", "negative").join(asks.select("row", "id", "near"), "row").select(
        F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
