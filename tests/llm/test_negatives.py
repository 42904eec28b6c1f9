"""Hard negatives against a search over all pairs of made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import negatives


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: random ones, a large group of copies, a tight cluster, short, zero, huge, NULL and empty ones."""
    rng = random.Random(4)
    centre = [rng.randint(50, 90) for _ in range(6)]
    rows = [(i, i % 3, [rng.randint(-99, 99) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, i % 2, centre) for i in range(60)]
    rows += [(300 + i, i % 3, [x + rng.randint(-20, 20) for x in centre]) for i in range(90)]
    rows += [(400, 0, [5, 5]), (401, 1, [0] * 6), (402, 1, []), (403, None, centre), (404, 1, None), (405, 2, [1, None]),
             (None, 1, centre), (410, 1, [2 ** 27, 1, 0, 0, 0, 0]), (411, 1, [2 ** 27, 2, 0, 0, 0, 0]), (420, 9, centre)]
    return spark.createDataFrame(rows, "id long, label int, vector array<long>").repartition(7)


def _all_pairs(rows, every):
    valid = [r for r in rows if None not in (r.id, r.label, r.vector) and None not in r.vector]
    out = []
    for a in valid:
        if a.id % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a.vector, r.vector)), r.id, r.label) for r in valid if r.id != a.id)
        for p, positive, _ in [s for s in scored if s[2] == a.label][:5]:
            band = [(n, i) for n, i, label in scored if label != a.label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a.id, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(band, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [negatives.BLOCK_ANCHORS, 20])
def test_results_equal_a_search_over_all_pairs(vectors, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(negatives, "TOGETHER", 3, raising=False)
    monkeypatch.setattr(negatives, "STRIDE", 16)
    got = negatives.hard_negatives(vectors, F.col("id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == _all_pairs(vectors.collect(), 5)


def test_no_rows_and_no_anchors_give_no_negatives(vectors):
    assert negatives.hard_negatives(vectors.limit(0), F.col("id") % 5 == 0).count() == 0
    assert negatives.hard_negatives(vectors, F.col("id") < 0).count() == 0


def test_repeated_ids_count_by_themselves(spark):
    rows = [(0, 1, [10, 0]), (0, 2, [10, 0]), (1, 1, [10, 0]), (1, 1, [10, 0]), (2, 2, [9, 0]), (2, 2, [9, 0]), (3, 2, [9, 0]), (4, 2, [8, 0]), (5, 2, [2, 0])]
    got = negatives.hard_negatives(spark.createDataFrame(rows, "id long, label int, vector array<long>"), F.col("id") == 0).collect()
    expected = [(0, 1, rank, i, 100, score) for rank, i, score in ((1, 2, 90), (2, 2, 90), (3, 3, 90))]
    assert set(map(tuple, got)) == set(expected)


def test_no_more_rows_are_held_than_can_be_returned():
    """Among equal scores too: a thousand copies of a row leave as many as are asked for, and raise the floor for the rest."""
    low, high = np.full((1, 1), -np.inf), np.full((1, 1), np.inf)
    search = negatives.Search(np.array([7]), np.array([1]), np.ones((1, 2)), low, high, True, 3)
    floor, ids = low.copy(), np.arange(1000)[::-1]
    held = negatives._best(search, floor, negatives.NOTHING, np.array([0]), np.full((1, 1000), 2.0), ids, np.ones(1000, dtype=int))
    assert held.tolist() == [[0, 0, 0], [2, 2, 2], [0, 1, 2]] and floor.tolist() == [[2]]
