"""The exact nearest neighbours of every row, without comparing all pairs.

Equal vectors are compared once.  The others are dealt to cells around centres
drawn from the data, and large cells are cut into blocks.  A vector's
neighbours within its own block bound how far its true ones can be.  It then
meets only the cells that reach into that distance, by the triangle inequality
or by their border with its own cell, and keeps nothing beyond it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretree.session import ScratchTables, materialize

MAX_CELLS = 1024       # centres go to every task
BLOCK_ROWS = 2048      # vectors that one task compares with as many others

_SLACK = 1e-9          # for rounding in the sums that decide which cells and vectors are met
_SLICE = 256           # vectors that are compared with a block at once


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _distances(scale: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Distances of one vector to many; differences are scaled, so equal ones stay equal."""
    return lambda one, many: np.sqrt((((many - one) * scale) ** 2).sum(axis=1))


def _within(asked: np.ndarray, held: np.ndarray, enough: int, bounds: np.ndarray, scale: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(i, j, distance)`` of the ``enough`` rows of ``held`` nearest to each asked row, with ties, none beyond its bound.

    One matrix product gives all distances up to rounding; those that may count are then computed as they are.
    """
    a, b = asked * scale, held * scale
    sizes = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)
    about, error = sizes - 2 * a @ b.T, _SLACK * sizes
    most = (bounds ** 2)[:, None] * (1 + _SLACK) + error
    if len(held) > enough:
        most = np.minimum(most, np.partition(about + error, enough - 1, axis=1)[:, enough - 1:enough] + error)
    i, j = np.nonzero(about <= most)
    away = np.sqrt((((held[j] - asked[i]) * scale) ** 2).sum(axis=1))
    kept = away <= bounds[i] * (1 + _SLACK)
    return i[kept], j[kept], away[kept]


def nearest_neighbours(rows: DataFrame, id_col: str, vector: str, k: int, scale: Sequence[float],
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id_col, rank, other, distance)``: the ``k`` other rows nearest to each row, all if there are fewer.

    Ids are unique text, vectors arrays of as many numbers as ``scale`` has; a
    distance is Euclidean over differences times ``scale``.  Ties go to the
    smaller id.  An empty table gives no rows.
    """
    lengths = np.array(scale, float)
    near = _distances(lengths)
    with ScratchTables(rows.sparkSession) as scratch:
        # Of equal vectors only the first k + 1 ids can be anyone's neighbours.
        equal = Window.partitionBy("v").orderBy("id")
        known = scratch.store(rows.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("v")), "neighbour-rows")
        points = scratch.store(known.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1)
                               .groupBy("v").agg(F.collect_list("id").alias("ids"))
                               .withColumn("point", F.monotonically_increasing_id()), "neighbour-points")
        n_cells = min(MAX_CELLS, math.ceil(points.count() / block_rows))
        centres = np.array([r.v for r in points.orderBy(F.xxhash64("v"), "v").limit(n_cells).collect()], float)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = [near(v, centres) for v in _matrix(batch.column("v"))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([int(d.argmin()) for d in away], pa.int32()),
                     pa.array([float(d.min()) for d in away], pa.float64())], [*batch.schema.names, "cell", "away"])

        placed = scratch.store(points.mapInArrow(place, "v array<double>, ids array<string>, point long, cell int, away double"),
                               "neighbour-cells")
        cells = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
        cells = scratch.store(cells, "neighbour-radii")
        reach = np.full(len(centres), -np.inf)   # a centre whose cell is empty is never met
        for r in cells.collect():
            reach[r.cell] = r.radius
        blocks = placed.join(F.broadcast(cells.select("cell", "blocks")), "cell").withColumn(
            "block", F.pmod(F.xxhash64("point"), "blocks").cast("int"))
        blocks = scratch.store(blocks.select("cell", "block", "point", "v", "ids"), "neighbour-blocks")

        def nearest(asked: pa.Table, held: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
            """``(row of asked, id, distance)`` of the first k + 1 ids in ``held``, the asked one included, within the bounds."""
            ids = held.column("ids").combine_chunks()
            names, counts = ids.flatten(), ids.value_lengths().to_numpy()
            starts, order = np.cumsum(counts) - counts, np.empty(len(names), int)
            order[sorted(range(len(names)), key=names.to_pylist().__getitem__)] = np.arange(len(names))
            mine, others, found = _matrix(asked.column("v")), _matrix(held.column("v")), []
            for at in range(0, len(mine), _SLICE):
                i, j, away = _within(mine[at:at + _SLICE], others, k + 1, bounds[at:at + _SLICE], lengths)
                n = counts[j]
                name = np.repeat(starts[j] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                i, away = np.repeat(i, n), np.repeat(away, n)
                first = np.lexsort((order[name], away, i))   # i stays as it is
                first = first[np.arange(len(i)) - np.searchsorted(i, i) <= k]
                found.append((at + i[first], name[first], away[first]))
            rows, name, away = (np.concatenate(c) for c in zip(*found, strict=True))
            return rows, names.take(pa.array(name)), away

        def visits(block: pa.Table) -> pa.Table:
            """The cells that may hold neighbours of each point of a block, and how far those can be."""
            n, own = len(block), block.column("cell")[0].as_py()
            rows, _, away = nearest(block, block, np.full(n, np.inf))
            bounds = np.where(np.bincount(rows, minlength=n) > k, away[np.searchsorted(rows, np.arange(n), "right") - 1], np.inf)
            apart = near(centres[own], centres)
            apart[apart == 0] = np.inf   # its own cell is always met
            met = []
            for v, bound in zip(_matrix(block.column("v")), bounds, strict=True):
                to = near(v, centres)
                beyond = (to ** 2 * (1 - _SLACK) - to[own] ** 2 * (1 + _SLACK)) / (2 * apart)   # the border with its own cell
                met.append(np.flatnonzero(np.maximum(to - reach, beyond) <= bound * (1 + _SLACK) + _SLACK).tolist())
            return pa.table({"point": block.column("point"), "v": block.column("v"), "bound": bounds,
                             "cells": pa.array(met, pa.list_(pa.int32()))})

        asked = scratch.store(blocks.groupBy("cell", "block").applyInArrow(visits, "point long, v array<double>, bound double, cells array<int>"),
                              "neighbour-visits")
        asked = asked.select("point", "v", "bound", F.explode("cells").alias("cell"))
        # A cell that many points meet is compared with them in several groups.
        crowds = scratch.store(asked.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("crowds"))
                               .join(cells.select("cell", "blocks"), "cell"), "neighbour-crowds")

        def every(n: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

        left = asked.join(F.broadcast(crowds), "cell").select(
            "cell", F.pmod(F.xxhash64("point"), "crowds").cast("int").alias("crowd"), every("blocks").alias("block"), "point", "v", "bound")
        right = blocks.join(F.broadcast(crowds), "cell").select("cell", every("crowds").alias("crowd"), "block", "v", "ids")

        def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
            if not len(asked) or not len(held):
                return pa.table({"point": pa.array([], pa.int64()), "other": pa.array([], pa.string()), "distance": pa.array([], pa.float64())})
            rows, names, away = nearest(asked, held, asked.column("bound").to_numpy())
            return pa.table({"point": asked.column("point").take(pa.array(rows)), "other": names, "distance": away})

        keys = ["cell", "crowd", "block"]
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "point long, other string, distance double")
        first = Window.partitionBy("point").orderBy("distance", "other")
        found = scratch.store(found.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n"), "neighbour-pairs")
        mine = Window.partitionBy("id").orderBy("distance", "other")
        ranked = (known.join(points.select("v", "point"), "v").join(found, "point").where("id != other")
                  .withColumn("rank", F.row_number().over(mine)).where(F.col("rank") <= k))
        return materialize(ranked.select(F.col("id").alias(id_col), "rank", "other", "distance"), "neighbours")
