"""Per-group rankings, gaps and extremes.

A window partitioned by a hot key puts the whole group in one task. Where the
answer only depends on group-level facts (a maximum, a count of larger values),
these operators compute the facts with partial aggregation and join them back,
so a group holding a third of all rows is still spread over many tasks. Plain
window versions are kept for small groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def join_group_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Joins per-group facts back to the rows; NULL group keys match each other."""
    renamed = stats.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                           *[c for c in stats.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(renamed[f"__k_{k}"])
    return df.join(renamed, cond, "left").drop(*[f"__k_{k}" for k in keys])


def gap_to_group_extremes(df: DataFrame, keys: Sequence[str], value_col: str,
                          max_gap: str = "gap_to_max", min_gap: str = "gap_to_min") -> DataFrame:
    """Group maximum minus the value, and the value minus the group minimum (NULLs ignored)."""
    stats = df.groupBy(*keys).agg(F.max(value_col).alias("__gmax"), F.min(value_col).alias("__gmin"))
    out = join_group_stats(df, stats, keys)
    return out.withColumn(max_gap, F.col("__gmax") - F.col(value_col)) \
              .withColumn(min_gap, F.col(value_col) - F.col("__gmin")).drop("__gmax", "__gmin")


def top_per_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rows holding their group's highest value; ties are all kept (rank 1)."""
    best = df.groupBy(*keys).agg(F.max(value_col).alias("__best"))
    return join_group_stats(df, best, keys).where(F.col(value_col) == F.col("__best")).drop("__best")


def descending_rank_stats(df: DataFrame, keys: Sequence[str], value_col: str, tiebreak: str) -> DataFrame:
    """Rank and neighbour facts for ordering each group by ``value_col`` descending, ``tiebreak`` ascending.

    Adds, per row:

    * ``rank``: 1 + number of rows of the group with a strictly higher value;
    * ``trailing_max``: the larger of the previous row's value and the row's own
      (the previous row in that order always has a value at least as high);
    * ``group_max``: the group's maximum.

    Computed from one row per distinct (group, value): a window runs only over
    those distinct values, and the facts are joined back to the rows.
    """
    per_value = df.groupBy(*keys, value_col).agg(
        F.count(F.lit(1)).alias("__n"), F.min(tiebreak).alias("__first_tb")
    )
    w = Window.partitionBy(*keys).orderBy(F.col(value_col).desc())
    per_value = (
        per_value
        .withColumn("__above", F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("__next_higher", F.lag(value_col).over(w))
        .withColumn("group_max", F.first(value_col).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    facts = per_value.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        F.col(value_col).alias("__v"), "__above", "__next_higher", "__first_tb", "group_max",
    )
    cond = F.col(value_col) == F.col("__v")
    for k in keys:
        cond = cond & df[k].eqNullSafe(facts[f"__k_{k}"])
    joined = df.join(facts, cond, "inner")
    is_first_of_value = F.col(tiebreak) == F.col("__first_tb")
    trailing = F.when(is_first_of_value & F.col("__next_higher").isNotNull(), F.col("__next_higher")).otherwise(F.col(value_col))
    return joined.select(
        *df.columns,
        (F.col("__above") + 1).cast("int").alias("rank"),
        trailing.alias("trailing_max"),
        F.col("group_max"),
    )


# Plain window forms, for groups known to be small.

def rank_within(df: DataFrame, keys: Sequence[str], value_col: str, out: str = "rank") -> DataFrame:
    """Descending rank; ties share a rank and leave gaps."""
    return df.withColumn(out, F.rank().over(Window.partitionBy(*keys).orderBy(F.col(value_col).desc())))


def trailing_max(df: DataFrame, keys: Sequence[str], value_col: str, tiebreak: str, out: str = "trailing_max") -> DataFrame:
    """Maximum of the previous and current row, ordered by value descending then ``tiebreak``."""
    w = Window.partitionBy(*keys).orderBy(F.col(value_col).desc(), F.col(tiebreak)).rowsBetween(-1, 0)
    return df.withColumn(out, F.max(value_col).over(w))


def forward_max(df: DataFrame, keys: Sequence[str], value_col: str, out: str = "forward_max") -> DataFrame:
    """Maximum from the current value to the end in ascending order.

    Evaluated as a growing frame in descending order, which gives the same
    answer in linear time.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value_col).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.max(value_col).over(w))


def running_max_gap(df: DataFrame, keys: Sequence[str], value_col: str, out: str = "gap") -> DataFrame:
    """Maximum over the default frame (descending order) and the gap from the value to it."""
    w = Window.partitionBy(*keys).orderBy(F.col(value_col).desc())
    return df.withColumn(out, F.max(value_col).over(w) - F.col(value_col))


def latest_per_group(df: DataFrame, group_col: str, order_col: str, tiebreak: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_col`` in each group; ties go to the smallest ``tiebreak`` values.

    Two aggregations instead of a window: the per-group maximum (partial
    aggregation), then the smallest tiebreak among the rows at that maximum.
    """
    best = df.groupBy(group_col).agg(F.max(order_col).alias(order_col))
    at_best = df.join(best, [group_col, order_col], "left_semi")
    others = [c for c in df.columns if c not in (group_col, order_col, *tiebreak)]
    pick = F.min(F.struct(*[F.col(c) for c in tiebreak], *[F.col(c) for c in others])).alias("__w")
    out = at_best.groupBy(group_col, order_col).agg(pick)
    return out.select(group_col, order_col, *[F.col(f"__w.{c}").alias(c) for c in [*tiebreak, *others]])


def running_max_before(df: DataFrame, keys: Sequence[str], slice_col: str, order_col: str, value: str, out_col: str) -> DataFrame:
    """Adds the greatest ``value`` among the rows of the same keys with a strictly smaller integer ``order_col``.

    ``slice_col`` cuts the order into periods, such as months. Each period is handled on its own and takes over one
    value from those before it, so a key that holds most rows is spread over its periods. Rows with a null key or period
    look only within their own period.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, slice_col).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    tops = df.groupBy(*keys, slice_col).agg(F.max(value).alias("__top"))
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in (*keys, slice_col)])
    carried = tops.select(*keys, slice_col, F.when(complete, F.max("__top").over(before)).alias("__carried"))
    # Nulls match here: otherwise the periods would be filtered, and ``df`` computed once with and once without them.
    return join_group_stats(df, carried, [*keys, slice_col]).withColumn(
        out_col, F.coalesce(F.max(value).over(inside), F.col("__carried"))).drop("__carried")
