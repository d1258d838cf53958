"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from featuretree.operators.neighbours import _within, nearest_neighbours
from featuretree.plans import career as C
from featuretree.plans.comparables import comparable_players

SCHEMA = "id string, v array<double>"


def brute_force(rows: list[tuple[str, list[float]]], k: int, scale: list[float]) -> set[tuple]:
    found = set()
    for name, v in rows:
        others = sorted((math.sqrt(sum(((a - b) * s) ** 2 for a, b, s in zip(v, w, scale, strict=True))), other)
                        for other, w in rows if other != name)
        found |= {(name, i + 1, other, round(d, 9)) for i, (d, other) in enumerate(others[:k])}
    return found


@pytest.mark.parametrize("block_rows", [8, 50, 5000])
def test_neighbours_are_those_of_all_pairs(spark, block_rows):
    """Small whole numbers give many ties; a third of the rows are equal."""
    draw = np.random.default_rng(4)
    points = draw.integers(0, 5, (160, 3)) + 20 * draw.integers(0, 3, (160, 1))
    rows = [(f"p{i:03}", p.astype(float).tolist()) for i, p in enumerate(points)]
    rows += [(f"é{i:03}", [1.0, 2.0, 3.0]) for i in range(80)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id", "v", 4, [1.0, 0.5, 2.0], block_rows)
    assert {(r.id, r["rank"], r.other, round(r.distance, 9)) for r in found.collect()} == brute_force(rows, 4, [1.0, 0.5, 2.0])


def test_few_or_no_rows(spark):
    two = spark.createDataFrame([("a", [1.0]), ("b", [3.0])], SCHEMA)
    assert sorted(tuple(r) for r in nearest_neighbours(two, "id", "v", 10, [1.0]).collect()) == [("a", 1, "b", 2.0), ("b", 1, "a", 2.0)]
    assert nearest_neighbours(two.limit(1), "id", "v", 10, [1.0]).count() == 0
    assert nearest_neighbours(two.limit(0), "id", "v", 10, [1.0]).count() == 0


def test_features_without_spread_and_their_unit_do_not_matter(spark):
    careers = [(f"p{i}", float(i * i % 7), float(i % 3), float(i % 2)) for i in range(20)]

    def compared(unit: float) -> list[tuple]:
        rows = [(name, *([hits * unit, wins] + [5.0] * (len(C.FEATURES) - 2)), label) for name, hits, wins, label in careers]
        players = spark.createDataFrame(rows, f"playerID string, {', '.join(f'{c} double' for c in C.FEATURES)}, label double")
        return sorted((r.playerID, r["rank"], r.comparable_id, round(r.distance, 9), r.comparable_label)
                      for r in comparable_players(players, 3).collect())

    assert compared(1.0) == compared(4.0)
    assert len(compared(1.0)) == 60


def test_distant_cells_send_no_pairs():
    """Groups far apart: each row's neighbours are in its own group, so no others may be handed on."""
    draw = np.random.default_rng(7)
    asked, held = draw.normal(size=(50, 3)), draw.normal(size=(70, 3))
    i, j, away = _within(asked, held + 100, 5, np.full(50, 2.0), np.ones(3))
    assert len(i) == len(j) == len(away) == 0
    i, j, away = _within(asked, held, 5, np.full(50, np.inf), np.ones(3))
    want = np.sort(np.linalg.norm(asked[:, None] - held, axis=2), axis=1)[:, :5]
    assert np.allclose(np.sort(away.reshape(50, 5), axis=1), want) and (i == np.repeat(np.arange(50), 5)).all()
