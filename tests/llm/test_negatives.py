"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from featuretree.llm import negatives


def rows_of(rng, n=400):
    """Vectors in tight groups, with repeats, ties and rows that take no part."""
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + 0.05 * rng.normal(size=6)).tolist(), int(rng.integers(0, 4))) for i in range(n)]
    rows += [(n + i, rows[3][1], i % 4) for i in range(40)]  # many copies of one vector
    rows += rows[10:14] * 2  # repeated rows
    return rows + [(900, None, 1), (910, rows[0][1], None), (920, [None] * 6, 1), (930, [math.nan] * 6, 1), (940, [], 2),
                   (950, [math.inf] * 6, 2), (960, [1.0, 2.0], 1), (970, [1.0, 1.9], 1), (980, [1.0, 1.7], 2), (None, rows[5][1], 1)]


def brute_force(rows):
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
              if i is not None and y is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for place, (anchor, a, label) in enumerate(usable):
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, y == label)
                        for p, (i, v, y) in enumerate(usable) if p != place and len(v) == len(a))
        for s, positive, _ in [x for x in scores if x[2]][:5]:
            inside = [x for x in scores if not x[2] and -50 * s <= -100 * x[0] <= -95 * s][:3]
            found += [(anchor, positive, rank, x[1], -s, -x[0]) for rank, x in enumerate(inside, 1)]
    return found


def test_negatives_equal_scoring_every_pair(spark):
    rows = rows_of(np.random.default_rng(5))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit("x"))
    found = negatives.mine(vectors, F.col("vec_id") % 10 == 0, block_rows=100)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows))


def test_nodes_cover_their_points():
    vectors = np.array([v for _, v, _ in rows_of(np.random.default_rng(1))[:400]])
    order, tree = negatives.cover_tree(vectors)
    x = negatives._one_norm(vectors)[order]
    assert sorted(order) == [*range(400)] and len(tree.radii) > 20 and tree.n_children.max() < 400
    for centre, radius, start, end in zip(tree.centres, tree.radii, tree.starts, tree.ends, strict=True):
        assert np.linalg.norm(x[start:end] - x[centre], axis=1).max() <= radius + 1e-9


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine(empty, F.col("vec_id") % 10 == 0).count() == 0
