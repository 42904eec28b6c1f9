"""Nested data: arrays exploded to rows, parallel arrays paired by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_array(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """One row per element of ``col``; NULL and empty arrays give no row."""
    return df.withColumn(out or col, F.explode(col))


def flatten_parallel(df: DataFrame, first: str, others: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """One row per position of the ``first`` array, with the element at that position of each other array.

    The first array sets the length; a shorter or NULL other array gives NULL.
    Pairs are made by position, never as a cross product.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != first and c not in others]
    exploded = df.select(*keep, *others, F.posexplode(first).alias("__pos", first))
    return exploded.select(*keep, first, *[F.get(F.col(o), F.col("__pos")).alias(o) for o in others])
