"""Graphs held as tables: chains of parents, totals over subtrees, and connected components.

Every function works in rounds whose number grows with the logarithm of the longest chain. A round only joins
and aggregates, so a node with very many neighbours is never gathered in one place. Rounds are stored in the shared
checkpoint folder, which keeps plans short and lets a lost executor's work be recovered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chain_to_root(df: DataFrame, id_col: str, parent_col: str, checkpoint_every: int = 1) -> DataFrame:
    """For every node, the number of steps up to the end of its parent chain and the node there.

    A chain ends at a node whose parent is NULL or names no node. Nodes whose
    chain runs into a cycle get NULL for both. Node ids must be unique (as an
    employee id is); rows with a NULL id are left out.

    Pointer jumping: each round every unresolved node jumps to its current
    ancestor's ancestor, so a chain of length ``d`` resolves in about
    ``log2(d)`` rounds, each one self-join. A round that resolves no node means
    every node left is caught in a cycle. Each round's state is checkpointed to
    the shared checkpoint folder, which keeps the plan short and lets a lost
    executor's work be recovered from the last round.

    Returns ``id_col``, ``depth`` and ``root``.
    """
    nodes = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).where(F.col("id").isNotNull())
    known = nodes.select(F.col("id").alias("known_id"))
    linked = nodes.join(known, nodes["parent"] == known["known_id"], "left").select(
        "id", F.when(F.col("known_id").isNotNull(), F.col("parent")).alias("parent")
    )
    state = linked.select(
        "id",
        F.coalesce("parent", "id").alias("anc"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    pending = state.where(~F.col("done")).count()
    rounds = 0
    while pending:
        rounds += 1
        s = state.where(~F.col("done")).alias("s")
        t = state.alias("t")
        step = s.join(t, F.col("s.anc") == F.col("t.id")).select(
            F.col("s.id").alias("id"), F.col("t.anc").alias("anc"),
            (F.col("s.dist") + F.col("t.dist")).alias("dist"), F.col("t.done").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(step)
        if rounds % checkpoint_every == 0:
            state = state.checkpoint()
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select(
        F.col("id").alias(id_col),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
        F.when(F.col("done"), F.col("anc")).alias("root"),
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``links`` (columns ``a``, ``b``).

    Each round hangs every node's larger neighbours under its smallest neighbour, then every node's smaller
    neighbours under the smallest of them. Both steps keep components whole and turn them into stars. A link of a node
    with itself says nothing, so a node that has no other link is not returned.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        edges = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            least.select("node", F.col("least").alias("root"))).where("node <> root").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.union(edges.select("root", "root").distinct())
        before = state


def _cycle_members(links: DataFrame) -> DataFrame:
    """``id`` of the nodes of ``links`` (``id``, ``parent``) that lie on a cycle; every chain has to end in one.

    Walking twice as far in each round, all nodes end up on the cycles. Once a walk reaches as many nodes as one
    half as long, nobody is still on the way.
    """
    jumps, reached = links.checkpoint(), None
    while True:
        ends = jumps.select(F.col("parent").alias("id")).distinct()
        count = ends.count()
        if count == reached:
            return ends
        reached = count
        on = jumps.select(F.col("id").alias("at"), F.col("parent").alias("next"))
        jumps = jumps.join(on, F.col("parent") == F.col("at")).select("id", F.col("next").alias("parent")).checkpoint()


def subtree_totals(df: DataFrame, id_col: str, parent_col: str, values: Mapping[str, Column]) -> DataFrame:
    """For every node, the sum of each of ``values`` over all nodes below it, its own value left out.

    A node counts once for every node that its chain of parents passes, so the members of a cycle lie below each
    other. A parent that names no node is none, and neither is a node its own. Ids must be unique; rows with a NULL id
    are left out. Values are summed as whole or decimal numbers as given; NULL adds nothing.

    No pair of node and descendant is ever formed. In each round a node takes over what the nodes twice as far below
    it as in the last round have gathered. Cycles are first merged into one node each.

    Returns ``id_col`` and one column per value, 0 where nothing lies below.
    """
    names = list(values)
    nodes = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), *[
        F.coalesce(v, F.lit(0)).alias(n) for n, v in values.items()]).where("id IS NOT NULL").checkpoint()
    known = nodes.select(F.col("id").alias("known"))
    links = nodes.where("id <> parent").join(known, F.col("parent") == F.col("known")).select("id", "parent")

    caught = chain_to_root(nodes, "id", "parent").where("root IS NULL").select("id")
    caught_links = links.join(caught, "id", "left_semi")
    merged = nodes.select("id", F.col("id").alias("group")).limit(0)
    if not caught.isEmpty():
        on_cycle = _cycle_members(caught_links)
        rings = connected_components(caught_links.join(on_cycle, "id", "left_semi").select(
            F.col("id").alias("a"), F.col("parent").alias("b")))
        merged = rings.select(F.col("node").alias("id"), F.col("root").alias("group")).checkpoint()

    up = merged.select(F.col("id").alias("parent"), F.col("group").alias("parent_group"))
    grouped = nodes.drop("parent").join(merged, "id", "left").withColumn("group", F.coalesce("group", "id"))
    parents = links.join(merged, "id", "left_anti").join(up, "parent", "left").select(
        F.col("id").alias("group"), F.coalesce("parent_group", "parent").alias("jump"))
    state = grouped.groupBy("group").agg(*[F.sum(n).alias(n) for n in names]).join(parents, "group", "left").checkpoint()
    while not state.where("jump IS NOT NULL").isEmpty():
        gained = state.where("jump IS NOT NULL").groupBy(F.col("jump").alias("group")).agg(
            *[F.sum(n).alias(f"{n}_gained") for n in names])
        on = state.where("jump IS NOT NULL").select(F.col("group").alias("jump"), F.col("jump").alias("next"))
        state = state.join(gained, "group", "left").join(on, "jump", "left").select(
            "group", *[(F.col(n) + F.coalesce(f"{n}_gained", F.lit(0))).alias(n) for n in names],
            F.col("next").alias("jump")).checkpoint()
    totals = state.select("group", *[F.col(n).alias(f"{n}_all") for n in names])
    return grouped.join(totals, "group").select(
        F.col("id").alias(id_col), *[(F.col(f"{n}_all") - F.col(n)).alias(n) for n in names])
