"""Seeded, exact and repeatable splits: holdouts and folds.

Rows are ranked by ``md5("<seed>:<key>")``.  The rank depends only on the seed
and the key, so the same seed gives the same split whatever the partitioning or
the order rows are stored in, and a split has exactly the size asked for
(``randomSplit`` gives neither).

Nothing is sorted.  The hash at a wanted rank is found digit by digit: counts of
the rows by the next digits of their hash say in which group the rank falls.
Each step narrows the search to one group in 4,096, so a few steps do for any
table.  After that the split is a filter on the hash.

The key should identify a row.  When it does not (copies of the same row), ask
for ``salt``: copies are then told apart by numbers of their own.  Copies are
interchangeable, so the held-out multiset is still fixed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretree.session import materialize

_DIGITS = 3   # digits of a hash that one step looks at
_SALT = "_salt"


def split_hash(seed: int, key_cols: Sequence[str]) -> Column:
    """The text that ranks a row; rows with a salt are told apart by 16 more digits."""
    *own, salt = key_cols if key_cols[-1] == _SALT else (*key_cols, None)
    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\\N")) for c in own]
    ranked = F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))
    return ranked if salt is None else F.concat(
        ranked, F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col(salt))), 16, "0"))


def hash_cuts(df: DataFrame, key_cols: Sequence[str], wanted: Sequence[tuple[int, int]]) -> list[str]:
    """For each ``(seed, n)`` the beginning of a hash up to which exactly ``n`` rows of ``df`` rank.

    A row ranks up to it if as many digits of its own hash are not above it.
    ``df`` is read once for each step, only its key columns.
    """
    cuts = ["" if n else None for _, n in wanted]
    left = {i: n for i, (_, n) in enumerate(wanted) if n}
    while left:
        parts = []
        for i in left:
            ranked = split_hash(wanted[i][0], key_cols)
            parts.append(F.when(ranked.startswith(cuts[i]), F.struct(
                F.lit(i).alias("i"), F.substring(ranked, len(cuts[i]) + 1, _DIGITS).alias("next"))))
        rows = df.select(F.explode(F.array_compact(F.array(*parts))).alias("p")).groupBy("p.i", "p.next").count()
        counts: dict[int, list[tuple[str, int]]] = {}
        for i, following, n in rows.collect():  # 4,096 for each cut at most
            counts.setdefault(i, []).append((following, n))
        for i, groups in counts.items():
            for following, n in sorted(groups):
                if left[i] <= n:
                    break
                left[i] -= n
            if following == "":
                raise ValueError("the key columns do not identify the rows to split")
            cuts[i] += following
            if left[i] == n:
                del left[i]
    return ["" if c is None else c for c in cuts]


def _up_to(seed: int, key_cols: Sequence[str], cut: str) -> Column:
    return F.substring(split_hash(seed, key_cols), 1, len(cut)) <= cut if cut else F.lit(False)


def _salted(df: DataFrame, key_cols: Sequence[str], salt: bool) -> tuple[DataFrame, list[str]]:
    if not salt:
        return df, list(key_cols)
    return materialize(df.withColumn(_SALT, F.monotonically_increasing_id()), "split-rows"), [*key_cols, _SALT]


def holdout_split(df: DataFrame, key_cols: Sequence[str], ratio: float = 0.2,
                  seed: int = 0, salt: bool = False) -> DataFrame:
    """``df`` plus ``is_test``; exactly ``ceil(ratio·n)`` rows are test rows."""
    return holdout_series(df, key_cols, [seed], ratio, salt).drop("iteration")


def holdout_series(df: DataFrame, key_cols: Sequence[str], seeds: Sequence[int],
                   ratio: float = 0.2, salt: bool = False) -> DataFrame:
    """One split per seed, numbered as iterations 1, 2, ...: ``df`` + iteration + is_test."""
    df, keys = _salted(df, key_cols, salt)
    size = math.ceil(ratio * df.count())
    cuts = hash_cuts(df, keys, [(seed, size) for seed in seeds])
    parts = F.array(*(F.struct(F.lit(i).alias("iteration"), _up_to(seed, keys, cut).alias("is_test"))
                      for i, (seed, cut) in enumerate(zip(seeds, cuts), 1)))
    return df.withColumn("_split", F.explode(parts)).select(
        *(F.col(f"`{c}`") for c in df.columns if c != _SALT), "_split.iteration", "_split.is_test")


def folds(df: DataFrame, key_cols: Sequence[str], n_folds: int = 5, seed: int = 0) -> DataFrame:
    """``df`` once for each fold, numbered as iterations 1, 2, ...: + iteration + is_test.

    Every row is a test row exactly once, and the sizes of the folds differ by at most one.
    """
    n = df.count()
    cuts = hash_cuts(df, key_cols, [(seed, n * i // n_folds) for i in range(1, n_folds)])
    fold = sum(((~_up_to(seed, key_cols, cut)).cast("int") for cut in cuts), F.lit(1))
    return (df.withColumn("_fold", fold)
            .withColumn("iteration", F.explode(F.sequence(F.lit(1), F.lit(n_folds))))
            .withColumn("is_test", F.col("_fold") == F.col("iteration")).drop("_fold"))
