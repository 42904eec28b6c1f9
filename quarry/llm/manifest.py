"""Merkle manifest of a table: digests that prove which rows a published data set held.

Every row is a leaf. The leaves of a group (a language, say) stand in key order; eight neighbours at a
time are hashed into a parent until one digest, the group's subroot, remains. The subroots are hashed
into one root in the same way. A row's path holds the digests of its neighbours on every level, which is
all that is needed to compute the root from the row alone: whoever knows the root can check a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shards import numbered
from quarry.llm.tables import checkpointed

FANOUT = 8
#: Nodes per window partition, a multiple of FANOUT, so that no run of neighbours is torn apart.
BLOCK = FANOUT ** 4


def digest(*fields: Column) -> Column:
    """SHA-256 (hexadecimal) of a row's fields, each written as its byte count and value, or ``-`` for NULL.

    The byte counts keep values apart: no two different rows are written alike.
    """
    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[written(f) for f in fields]), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the joined digests of the neighbours ``left`` and ``right`` of each in its run of eight."""
    order = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.col("place") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(order)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < run, F.lead("digest", k).over(order)) for k in range(1, FANOUT)]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: the first child of each run hashes the whole run."""
    return nodes.where(F.col("place") % FANOUT == 0).select(
        "tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"),
        F.sha2(F.concat("digest", "right"), 256).alias("digest"))


def _hashed_up(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hashes each tree up to its top.

    ``leaves`` has ``tree``, ``place`` (from 0, no gaps), ``size`` (leaves of the tree) and ``digest``.
    Returns the leaves with ``path`` (neighbours per level, from below), and each tree's top digest.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, tops, nodes = [], leaves.where("size = 1"), leaves
    while largest > 1:
        levels.append(_with_siblings(nodes.where("size > 1")))
        nodes = checkpointed(_parents(levels[-1]))
        tops = tops.select("tree", "digest").union(nodes.where("size = 1").select("tree", "digest"))
        largest = -(-largest // FANOUT)
    step = F.array(F.struct("left", "right"))
    above = None
    for level in reversed(levels):
        if above is None:
            above = level.withColumn("path", step)
        else:
            upper = above.select(F.col("tree").alias("up_tree"), F.col("place").alias("up_place"),
                                 F.col("path").alias("up_path"))
            above = level.join(upper, (F.col("tree") == F.col("up_tree"))
                               & (F.floor(F.col("place") / FANOUT) == F.col("up_place")), "left").withColumn(
                "path", F.concat(step, F.coalesce("up_path", F.array().cast("array<struct<left:string,right:string>>")))
            ).drop("up_tree", "up_place", "up_path")
    alone = leaves.where("size = 1").withColumn("path", F.array().cast("array<struct<left:string,right:string>>"))
    paths = alone if above is None else above.drop("left", "right").unionByName(alone)
    return paths, tops.select("tree", "digest")


def manifest(frame: DataFrame, group_col: str, order_by: list[str], leaf_col: str = "leaf") -> DataFrame:
    """``frame`` with ``subroot`` (its group's digest), ``root`` and ``path`` of every row.

    ``leaf_col`` holds each row's own digest (see ``digest``), ``order_by`` the order of a group's leaves,
    in which NULLs come first. Rows equal in it are ordered by their digest, so the root depends on the
    rows alone. A NULL group is a group, the first one; repeated rows are leaves of their own; an empty
    table gives an empty manifest. Columns named ``subroot``, ``root`` or ``path`` are replaced.

    Leaves are numbered by range partitions and hashed in windows of a few thousand neighbours, so one
    group may hold all rows. Each level is an eighth of the one below and is stored before the next.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in frame.columns if c not in ("subroot", "root", "path")])
    keys = [f"key{i}" for i in range(len(order_by))]
    # Stored first: dealing rows out by ranges reads its input twice, and hashing whole rows is the costly part.
    keyed = checkpointed(frame.select(
        row.alias("row"), F.col(f"`{group_col}`").alias("group"), F.col(f"`{leaf_col}`").alias("digest"),
        *[F.col(f"`{c}`").alias(k) for c, k in zip(order_by, keys)]))
    ranked, _ = numbered(keyed, ["group", *keys, "digest"], "number")
    # A group is named by the number of its first row: never NULL, and in the order of the groups.
    groups = ranked.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("size")).withColumnRenamed(
        "group", "of_group")
    leaves = ranked.join(groups, F.col("group").eqNullSafe(F.col("of_group"))).select(
        "row", "tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest")
    paths, subroots = _hashed_up(leaves)

    ranked, n = numbered(subroots, ["tree"], "place")
    tops, root = _hashed_up(ranked.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(n).cast("long").alias("size"),
                                          "digest", F.col("tree").alias("group_tree")))
    upper = tops.select("group_tree", F.col("digest").alias("subroot"), F.col("path").alias("group_path"))
    return paths.join(upper, F.col("tree") == F.col("group_tree")).join(
        F.broadcast(root.select(F.col("digest").alias("root")))).select(
        "row.*", "subroot", "root", F.concat("path", "group_path").alias("path"))


def refolded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def proof(path: Column) -> Column:
    """One digest over all neighbours on a path, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
