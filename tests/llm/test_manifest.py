"""The Merkle manifest against a tree built by hand on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _top(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [_hash(*digests[i:i + 8]) for i in range(0, len(digests), 8)]
    return digests[0]


@pytest.fixture(scope="module")
def rows(spark):
    """Groups of 1, 8, 9 and 130 rows, a NULL group, a repeated row and columns named like results."""
    data = [("a", 5, "one")] + [("b", i, f"é{i}") for i in range(8)] + [("c", -i, None) for i in range(9)]
    data += [("d", i * 3 % 131, "x" * i) for i in range(130)] + [(None, 1, "n"), (None, None, "n"), (None, 1, "n")]
    return spark.createDataFrame([(*r, "old") for r in data], "kind string, id long, text string, root string").repartition(4).withColumn(
        "leaf", manifest.digest(F.col("id"), F.col("text")))


def test_root_and_subroots_equal_a_tree_built_by_hand(rows):
    got = manifest.manifest(rows, "kind", ["id"]).collect()
    assert len(got) == rows.count()
    groups: dict = {}
    for r in got:
        assert r.leaf == _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.id, r.text)))
        groups.setdefault(r.kind, []).append(((r.id is not None, r.id or 0, r.leaf), r))
    tops = []
    for kind in [None, "a", "b", "c", "d"]:
        tops.append(_top([r.leaf for _, r in sorted(groups[kind], key=lambda pair: pair[0])]))
        assert {r.subroot for _, r in groups[kind]} == {tops[-1]}
    assert {r.root for r in got} == {_top(tops)}


def test_a_path_leads_an_unchanged_row_to_the_root_and_no_other(rows):
    changed = F.sha2(F.concat("leaf", F.lit("x")), 256)
    got = manifest.manifest(rows, "kind", ["id"]).select(
        (manifest.refolded(F.col("leaf"), F.col("path")) == F.col("root")).alias("same"),
        (manifest.refolded(changed, F.col("path")) == F.col("root")).alias("other"), "path",
        manifest.proof(F.col("path")).alias("proof"))
    for r in got.collect():
        assert r.same and not r.other
        assert r.proof == _hash(*(step.left + step.right for step in r.path))


def test_one_row_is_its_own_root_and_no_rows_give_no_manifest(rows):
    one = manifest.manifest(rows.where("kind = 'a'"), "kind", ["id"]).first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert manifest.manifest(rows.limit(0), "kind", ["id"]).count() == 0


def test_fields_with_moved_borders_have_other_digests(spark):
    row = spark.range(1).select(manifest.digest(F.lit("ab"), F.lit("c")).alias("x"), manifest.digest(F.lit("a"), F.lit("bc")).alias("y"),
                                manifest.digest(F.lit("-")).alias("dash"), manifest.digest(F.lit(None)).alias("null")).first()
    assert len(set(row)) == 4
