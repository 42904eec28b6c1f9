"""A batch of document changes gives the same collection as the changes made one after the other."""

from __future__ import annotations

import random

import pytest

from quarry.operators import documents

OPS = ("insert", "replace", "update", "upsert", "delete")


def _one_by_one(collection: dict, changes: list) -> dict:
    state = {i: list(doc) for i, doc in collection.items()}
    for i, _, op, doc, fields in sorted(changes, key=lambda c: c[1]):
        if op == "delete":
            state.pop(i, None)
        elif op == "upsert" or (op == "insert" and i not in state) or (op == "replace" and i in state):
            state[i] = list(doc)
        elif op == "update" and i in state:
            for f in fields:
                state[i]["ab".index(f)] = doc["ab".index(f)]
    return {i: tuple(doc) for i, doc in state.items()}


def _applied(spark, collection: dict, changes: list) -> dict:
    stored = spark.createDataFrame([(i, *doc) for i, doc in collection.items()], "_id long, a int, b string")
    batch = spark.createDataFrame(changes, "_id long, seq long, op string, doc struct<a int, b string>, fields array<string>")
    return {r._id: (r.a, r.b) for r in documents.apply_changes(stored, batch).collect()}


@pytest.mark.parametrize("there", [True, False])
def test_every_order_of_three_changes(spark, there):
    """Each id gets one of all sequences of three operations, among them insert-replace and delete-replace."""
    collection, changes, number = {}, [], 0
    for first in OPS:
        for second in OPS:
            for third in OPS:
                if there:
                    collection[number] = (0, "old")
                for step, op in enumerate((first, second, third), 1):
                    doc = None if op == "delete" else (step, f"new {step}")
                    changes.append((number, step, op, doc, ["a"] if op == "update" else None))
                number += 1
    collection[number] = (7, "untouched")
    assert _applied(spark, collection, changes) == _one_by_one(collection, changes)


def test_long_random_batches(spark):
    rng = random.Random(4)
    collection = {i: (i, None if i % 3 else "x") for i in range(0, 60, 2)}
    changes = []
    for seq in range(600):
        op = rng.choice(OPS)
        doc = None if op == "delete" else (rng.randrange(100), rng.choice(["p", "q", None]))
        changes.append((rng.randrange(60), seq, op, doc, rng.sample(["a", "b"], rng.randint(1, 2)) if op == "update" else None))
    assert _applied(spark, collection, changes) == _one_by_one(collection, changes)
