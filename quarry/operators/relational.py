"""Joins and set operations that carry more meaning than a bare ``join`` call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.cleaning import parse_strict

# Largest lookup side, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Joins ``big`` to a lookup table, broadcasting the lookup only when it is proven small.

    The lookup's row count is measured first (one cheap job); above the bound the
    join stays a shuffle join, where adaptive execution can still split skewed keys.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        return big.join(small, on, how)
    if small.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def attach_scalars(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """Adds table-wide aggregates (such as a grand total) as columns on every row.

    The aggregate is a single row, so it is broadcast; the whole plan stays lazy
    instead of collecting the scalars to the driver.
    """
    totals = df.agg(*aggs)
    return df.crossJoin(F.broadcast(totals))


def exclusive_rows(a: DataFrame, b: DataFrame, keys: Sequence[str], side_col: str = "side",
                   a_label: str = "a", b_label: str = "b") -> DataFrame:
    """Distinct keys present on one side only, labelled with the side that has them.

    Both sides are reduced to distinct keys first, so a key repeated millions
    of times costs no more than one occurrence in the anti-joins.
    """
    ka = a.select(*keys).where(_all_not_null(keys)).distinct()
    kb = b.select(*keys).where(_all_not_null(keys)).distinct()
    only_a = ka.join(kb, list(keys), "left_anti").withColumn(side_col, F.lit(a_label))
    only_b = kb.join(ka, list(keys), "left_anti").withColumn(side_col, F.lit(b_label))
    return only_a.unionByName(only_b)


def lookup_roles(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str],
                 how: str = "inner") -> DataFrame:
    """Joins one dimension several times, once per role.

    ``roles`` maps a fact column holding a dimension key to a prefix; every
    dimension column ``c`` arrives as ``<prefix>_<c>`` for that role.
    """
    out = fact
    for fact_col, prefix in roles.items():
        renamed = dim.select(*[F.col(c).alias(f"{prefix}_{c}") for c in dim.columns])
        out = out.join(renamed, out[fact_col] == renamed[f"{prefix}_{dim_key}"], how).drop(f"{prefix}_{dim_key}")
    return out


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                salts: int = 16) -> DataFrame:
    """Equi-join that spreads every key of ``big`` over ``salts`` partitions.

    For joins adaptive execution cannot split (a hot key on the side kept by a
    full outer join, for example): each ``big`` row gets a salt from a hash of
    its own values (so a retried task after an executor loss reproduces the
    same salts), and ``small`` is replicated once per salt. ``small`` grows
    ``salts``-fold, so use it when that side is much smaller. For ``full`` and
    ``right`` joins an unmatched ``small`` row appears once, not once per salt.
    """
    keys = list(keys)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    left = big.withColumn("__salt", salt)
    right = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        matched = left.join(right, keys + ["__salt"], "left" if how.startswith("full") or how == "outer" else "inner")
        unmatched_small = small.join(big.select(*keys).distinct(), keys, "left_anti")
        return matched.drop("__salt").unionByName(unmatched_small, allowMissingColumns=True)
    return left.join(right, keys + ["__salt"], how).drop("__salt")


def union_all(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def union_sources(typed: DataFrame, lines: DataFrame, schema: T.StructType, line_col: str = "value",
                  sep: str = ",") -> DataFrame:
    """Conforms a typed source and a raw delimited-text source to one schema, then unions them (bag union).

    Text lines are parsed strictly: a line with a bad or missing field is dropped.
    """
    conformed = typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return conformed.unionByName(parse_strict(lines, line_col, schema, sep))


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
