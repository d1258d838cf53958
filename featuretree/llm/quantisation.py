"""Near-duplicate embeddings through an inverted file with product quantisation.

Coarse centres split the vectors into lists.  Within a list a vector is coded by
what remains after its centre is taken off: the nearest codeword in each of a
few subspaces.  A query looks through several lists.  Distances to the codes come
from lookup tables, and since the coding error of every vector is known, those
that could be near enough are found without loss and compared exactly.

The centres and codewords are fitted to a bounded sample, but every vector is
indexed and every vector is a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretree.llm.components import connected_components
from featuretree.llm.frames import col
from featuretree.session import materialize

BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Index:
    centres: np.ndarray
    words: tuple[np.ndarray, ...]  # codewords of each subspace

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.split(x, np.cumsum([w.shape[1] for w in self.words])[:-1], axis=1)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all rows of ``y``."""
    return (x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1)


def _centres(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means; a centre without vectors stays where it is."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = _distances(x, centres).argmin(1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _units(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit(sample: np.ndarray, n_lists: int, subspaces: int = 8, seed: int = 0) -> Index:
    """Fit the index to unit vectors, one per row."""
    rng = np.random.default_rng(seed)
    centres = _centres(sample, n_lists, rng)
    rest = sample - centres[_distances(sample, centres).argmin(1)]
    parts = np.array_split(rest, min(subspaces, rest.shape[1]), axis=1)
    return Index(centres, tuple(_centres(p, 256, rng) for p in parts))


def _code(nodes: DataFrame, index: Index, probes: int) -> DataFrame:
    """Add each vector's lists, nearest first, its code in the first, and the error of the code."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _units(batch.column("vector"))
            lists = np.argsort(_distances(x, index.centres), axis=1)[:, :probes]
            rest = x - index.centres[lists[:, 0]]
            codes = [_distances(p, w).argmin(1) for p, w in zip(index.parts(rest), index.words, strict=True)]
            coded = np.hstack([w[c] for w, c in zip(index.words, codes, strict=True)])
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(list(lists.astype(np.int32)), pa.list_(pa.int32())),
                pa.array([c.tobytes() for c in np.column_stack(codes).astype(np.uint8)], pa.binary()),
                pa.array(np.linalg.norm(rest - coded, axis=1))], [*batch.schema.names, "lists", "code", "error"])

    return nodes.mapInArrow(code, "node long, copies long, vector array<float>, lists array<int>, code binary, error double")


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the smallest one reachable over the links from ``a`` to ``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _search(index: Index, min_cosine: float):
    """Compare the queries of a block with the vectors of a list."""
    reach = np.sqrt(2 - 2 * min_cosine)

    def search(key: tuple, block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        both, place = block.combine_chunks(), key[0].as_py()
        found = {"node": [np.array([], np.int64)], "links": [np.array([], np.int64)], "root": [np.array([], np.int64)]}
        if asks.any() and not asks.all():
            q, m = both.filter(pa.array(asks)), both.filter(pa.array(~asks))
            x, y = (_units(t.column("vector").combine_chunks()) for t in (q, m))
            ids = [t.column("node").to_numpy() for t in (q, m)]
            copies = [t.column("copies").to_numpy() for t in (q, m)]
            codes = np.frombuffer(b"".join(m.column("code").to_pylist()), np.uint8).reshape(len(y), -1)
            limit = (reach + m.column("error").to_numpy() + 1e-9) ** 2
            home = np.array([v[0] for v in q.column("lists").to_pylist()])
            seen_by = np.array([np.isin(np.arange(len(index.centres)), v) for v in m.column("lists").to_pylist()])
            all_ids, where = np.unique(np.concatenate(ids), return_inverse=True)
            counts, roots = np.zeros(len(all_ids), np.int64), np.arange(len(all_ids))
            for at in range(0, len(x), 256):
                part = x[at:at + 256]
                tables = [_distances(p, w) for p, w in zip(index.parts(part - index.centres[place]), index.words, strict=True)]
                near = sum(t[:, codes[:, i]] for i, t in enumerate(tables)) <= limit
                i, j = np.nonzero(near)
                exact = np.concatenate([np.einsum("ij,ij->i", part[i[k:k + 65536]], y[j[k:k + 65536]])
                                        for k in range(0, len(i) + 1, 65536)])
                i, j = i[exact >= min_cosine] + at, j[exact >= min_cosine]
                i, j = i[other := ids[0][i] != ids[1][j]], j[other]
                a, b = where[i], where[len(x) + j]
                np.add.at(counts, a, copies[1][j])
                once = ~seen_by[j, home[i]]  # the other way round no list brings these two together
                np.add.at(counts, b[once], copies[0][i[once]])
                roots = _joined(np.concatenate([a, roots]), np.concatenate([b, np.arange(len(roots))]), len(roots))
            hit = counts > 0
            hit[roots[roots != np.arange(len(roots))]] = True
            hit |= roots != np.arange(len(roots))
            found = {"node": [all_ids[hit]], "links": [counts[hit]], "root": [all_ids[roots[hit]]]}
        return pa.table({k: np.concatenate(v) for k, v in found.items()})

    return search


def _links(coded: DataFrame, index: Index, min_cosine: float) -> DataFrame:
    """``(node, links, root)``: parts of each node's number of links, and a node it is joined to."""
    asked = coded.select("*", F.explode("lists").alias("list"))
    sizes = coded.groupBy(F.col("lists")[0].alias("list")).agg(F.count("*").alias("held")).join(
        asked.groupBy("list").agg(F.count("*").alias("asking")), "list")
    blocks = F.broadcast(sizes.select("list", *(F.ceil(F.col(c) / BLOCK_ROWS).cast("int").alias(c)
                                                for c in ("held", "asking"))))  # one row per list
    own = F.xxhash64("node")
    every = {c: F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("held", "asking")}
    columns = ["list", "node", "copies", "vector", "lists", "code", "error"]
    members = coded.withColumn("list", F.col("lists")[0]).join(blocks, "list").select(
        *columns, F.lit(False).alias("asks"), F.pmod(own, "held").cast("int").alias("h"), every["asking"].alias("a"))
    queries = asked.join(blocks, "list").select(
        *columns, F.lit(True).alias("asks"), every["held"].alias("h"), F.pmod(own, "asking").cast("int").alias("a"))
    return members.unionByName(queries).groupBy("list", "h", "a").applyInArrow(
        _search(index, min_cosine), "node long, links long, root long")


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.9,
                    probes: int = 12, sample_rows: int = 20_000, list_rows: int = 256, max_lists: int = 2048) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors``.

    Two vectors are linked if their cosine in double precision is at least
    ``min_cosine`` and one looks through the other's list.  Equal vectors are
    always linked.  ``component_id`` is the smallest id reachable.  Vectors that
    are null, zero, or that hold anything but finite numbers link with nothing, and
    vectors of one length only with each other.  The index is fitted to ``sample_rows`` vectors.
    """
    rows = vectors.select(col(vec_id).alias("vec_id"), col(vector).cast("array<float>").alias("vector"))
    usable = (F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
              & F.exists("vector", lambda v: v != 0))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    found = rows.where(F.col("vector").isNotNull())
    alone = F.lit(0).cast("long")
    # Models give vectors of one length, or of a few; each has an index of its own.
    lengths = [r[0] for r in found.select(F.size("vector")).distinct().collect()]
    known = [_groups(found.where(F.size("vector") == n), min_cosine, probes, sample_rows, list_rows, max_lists)
             for n in sorted(lengths)]
    if not known:
        return rows.select("vec_id", alone.alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.join(reduce(DataFrame.union, known), "vector", "left").select(
        "vec_id", F.coalesce("n_links", alone).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _groups(found: DataFrame, min_cosine: float, probes: int, sample_rows: int, list_rows: int, max_lists: int) -> DataFrame:
    """``(vector, component_id, n_links)`` of all distinct vectors, which have one length."""
    nodes = materialize(found.groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
                        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sample = nodes.select("vector").orderBy(F.xxhash64("node")).limit(sample_rows).toArrow()
    index = fit(_units(sample.column(0).combine_chunks()), max(1, min(max_lists, nodes.count() // list_rows)))
    coded = materialize(_code(nodes.select("node", "copies", "vector"), index, probes), "coded-vectors")
    links = materialize(_links(coded, index, min_cosine), "vector-links")
    roots = connected_components(links.select("node", F.col("root").alias("other")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.join(counts, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    return known.join(smallest, "root").select("vector", "component_id", (
        F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
