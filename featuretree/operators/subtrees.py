"""Growing the part of a tree below one node inside a task, for nodes whose rows fit there.

The splits are those of :mod:`featuretree.operators.tree`: highest gain, then
lowest feature, then lowest threshold.  All nodes of a level are split together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def _impurity(a: np.ndarray, b: np.ndarray, criterion: str) -> np.ndarray:
    """Impurity of nodes with ``a`` and ``b`` rows of the two classes."""
    n = a + b
    if criterion == "gini":
        return 1 - (a / n) ** 2 - (b / n) ** 2
    parts = [np.where(c > 0, c / n * (np.log(np.maximum(c, 1) / n) / np.log(2.0)), 0.0) for c in (a, b)]
    return -(parts[0] + parts[1])


def _drawn(valid: np.ndarray, paths: list[str], tree: int, how_many: int, seed: int) -> np.ndarray:
    """The ``how_many`` features of each node with the smallest hashes, among the valid ones."""
    import xxhash   # only random features need it

    def number(n: int) -> bytes:
        return n.to_bytes(4 if -2**31 <= n < 2**31 else 8, "little", signed=True)

    last = number(seed)
    order = np.full(valid.shape, np.iinfo(np.int64).max)
    for i, path in enumerate(paths):
        start = xxhash.xxh64_intdigest(path.encode(), tree % 2**64)
        for f in np.flatnonzero(valid[i]).tolist():
            draw = xxhash.xxh64_intdigest(last, xxhash.xxh64_intdigest(number(f), start))
            order[i, f] = draw - 2**64 if draw >= 2**63 else draw
    kept = np.zeros_like(valid)
    np.put_along_axis(kept, np.argsort(order, axis=1, kind="stable")[:, :how_many], True, axis=1)
    return kept & valid


def _best_cuts(o: np.ndarray, x: np.ndarray, rank: np.ndarray, node: np.ndarray, w0: np.ndarray, w1: np.ndarray,
               c0: np.ndarray, c1: np.ndarray, whole: np.ndarray, criterion: str) -> tuple[np.ndarray, ...]:
    """``(node, gain, threshold)`` of the best cut of one feature in every node where it varies.

    ``o`` lists the training rows by node and value; ``c0``, ``c1`` and ``whole`` are the nodes' counts and impurity.
    """
    at, r = node[o], rank[o]
    cut = np.flatnonzero((at[1:] == at[:-1]) & (r[1:] != r[:-1]))
    if not len(cut):
        return cut, np.empty(0), np.empty(0)
    of = at[cut]
    l0, l1 = (np.cumsum(w[o])[cut] - (np.cumsum(c) - c)[of] for w, c in ((w0, c0), (w1, c1)))
    t0, t1 = c0[of], c1[of]
    gain = (whole[of] - (l0 + l1) / (t0 + t1) * _impurity(l0, l1, criterion)
            - (t0 + t1 - l0 - l1) / (t0 + t1) * _impurity(t0 - l0, t1 - l1, criterion))
    starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    top = np.repeat(np.maximum.reduceat(gain, starts), np.diff(np.r_[starts, len(of)]))
    best = np.flatnonzero(gain == top)
    best = best[np.r_[True, of[best][1:] != of[best][:-1]]]   # the lowest threshold
    low, high = x[o[cut[best]]], x[o[cut[best] + 1]]
    with np.errstate(over="ignore"):
        middle = (low + high) / 2
    return of[best], gain[best], np.where(middle < high, middle, low)


def _features(lists: pa.ChunkedArray) -> np.ndarray:
    """A row for each feature, filled chunk by chunk, so that the values are never held a third time."""
    chunks = [c for c in lists.chunks if len(c)]
    x, at = np.empty((len(chunks[0][0]), len(lists))), 0
    for chunk in chunks:
        x[:, at:at + len(chunk)] = chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1).T
        at += len(chunk)
    return x


def subtree_grower(tree_cols: list[str], schema: pa.Schema, max_depth: int | None,
                   random_features: int | None, seed: int) -> Callable[[pa.Table], pa.Table]:
    """A function from the rows of one node to its subtree: node rows, then a row for each held-out row (``_rid``)."""

    def grow(rows: pa.Table) -> pa.Table:
        x = _features(rows.column("_x"))
        train = rows.column("_train").to_numpy()
        weight = np.where(train, rows.column("_w").fill_null(0).to_numpy(), 0)
        positive = rows.column("_y").to_numpy() == 1
        w0, w1 = np.where(positive, 0, weight), np.where(positive, weight, 0)
        criterion, tree = rows.column("_crit")[0].as_py(), rows.column("_tree")[0].as_py()
        paths = [rows.column("path")[0].as_py()]
        learned = np.flatnonzero(train).astype(np.int32)
        ranks = [np.unique(v, return_inverse=True)[1].astype(np.int32) for v in x]
        orders = [learned[np.argsort(r[learned], kind="stable")] for r in ranks]
        node = np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        found: list[dict[str, np.ndarray | list]] = []
        while paths:
            k, mine = len(paths), node[live]
            c0, c1 = (np.bincount(mine, w[live], k).astype(np.int64) for w in (w0, w1))
            whole = _impurity(c0, c1, criterion)
            gains, cuts = np.full((k, len(x)), -np.inf), np.zeros((k, len(x)))
            may_split = (c0 > 0) & (c1 > 0) & (max_depth is None or len(paths[0]) < max_depth)
            if may_split.any():
                for f, o in enumerate(orders):
                    at, gain, threshold = _best_cuts(o, x[f], ranks[f], node, w0, w1, c0, c1, whole, criterion)
                    gains[at, f], cuts[at, f] = gain, threshold
                gains[~may_split] = -np.inf
                if random_features is not None:
                    gains[~_drawn(gains > -np.inf, paths, tree, random_features, seed)] = -np.inf
            splits = (gains > -np.inf).any(axis=1)
            feature = gains.argmax(axis=1) if len(x) else np.zeros(k, np.int64)
            threshold = cuts[np.arange(k), feature] if len(x) else np.zeros(k)
            prediction = np.where(c1 > c0, 1.0, 0.0)
            found.append({"path": paths, "depth": np.full(k, len(paths[0])), "count_0": c0, "count_1": c1, "impurity": whole,
                          "prediction": prediction, "feature_index": pa.array(feature, mask=~splits),
                          "threshold": pa.array(threshold, mask=~splits)})
            ended = live[~splits[mine] & ~train[live]]
            found.append({"path": pa.array(paths).take(pa.array(node[ended])), "prediction": prediction[node[ended]],
                          "_rid": rows.column("_rid").take(pa.array(ended))})
            live = live[splits[mine]]
            mine = node[live]
            goes_right = ~(x[feature[mine], live] <= threshold[mine])
            child = np.full(len(rows), -1)
            child[live] = 2 * (np.cumsum(splits) - 1)[mine] + goes_right
            node, paths = child, [paths[i] + side for i in np.flatnonzero(splits).tolist() for side in "LR"]
            short = np.uint16 if len(paths) < 2**16 else np.int64   # short numbers sort in linear time
            for f, o in enumerate(orders):
                o = o[node[o] >= 0]
                orders[f] = o[np.argsort(node[o].astype(short), kind="stable")]
        return pa.concat_tables([_table(part, rows, tree_cols, schema) for part in found])

    return grow


def _table(part: dict[str, np.ndarray | list], rows: pa.Table, tree_cols: list[str], schema: pa.Schema) -> pa.Table:
    n = len(part["path"])
    columns = []
    for field in schema:
        if field.name in tree_cols:
            column = rows.column(field.name).take(pa.array(np.zeros(n, np.int64)))
        else:
            column = part.get(field.name, pa.nulls(n, field.type))
        columns.append(column.cast(field.type) if isinstance(column, pa.Array | pa.ChunkedArray) else pa.array(column, field.type))
    return pa.table(columns, schema=schema)
