"""Aggregations: shares of a total, exact distinct counts, cross tables, bands, vectors, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quarry.functions.core import exact_mean


def round_half_away(c: Column, digits: int = 2) -> Column:
    """Rounds half away from zero (Spark's ``round``)."""
    return F.round(c, digits)


def share_of_total(grouped: DataFrame, value_col: str, share_col: str = "share_pct",
                   digits: int = 2) -> DataFrame:
    """Adds ``round(value / total * 100, digits)``; NULL when the total is zero.

    ``grouped`` is an already aggregated result (one row per group), so the total
    is a one-row aggregate broadcast to every group. When ``value_col`` is an
    exact decimal, the total is exact too and the value is returned as a double.
    """
    total = grouped.agg(F.sum(value_col).alias("__total"))
    value = F.col(value_col).cast("double")
    ratio = F.try_divide(value, F.col("__total").cast("double")) * 100
    return (
        grouped.crossJoin(F.broadcast(total))
        .withColumn(share_col, F.when(F.col("__total") != 0, round_half_away(ratio, digits)))
        .withColumn(value_col, value)
        .drop("__total")
    )


def count_distinct_with_null(c: str) -> Column:
    """Exact distinct count where NULL counts as one more value when present."""
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def cross_tab(df: DataFrame, row: str, col: str, values: Sequence[str], null_row: str = "null",
              null_col: str | None = None) -> DataFrame:
    """Pair counts with one column per value of ``col``; absent pairs give 0.

    ``values`` lists the expected column values, so the table is one pass of
    conditional counts (no extra job to discover the values). NULL ``row``
    values are written as ``null_row``; NULL ``col`` values are counted in
    ``null_col`` when given.
    """
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(v) for v in values]
    if null_col:
        aggs.append(F.count_if(F.col(col).isNull()).alias(null_col))
    key = F.coalesce(F.col(row).cast("string"), F.lit(null_row)).alias(f"{row}_{col}")
    return df.groupBy(key).agg(*aggs)


def band_of(c: Column, edges: Sequence[float]) -> Column:
    """Index of the right-closed band of ``c``: 0 for ``c <= edges[0]``, len(edges) above the last."""
    out = None
    for i, edge in enumerate(edges):
        out = F.when(c <= edge, F.lit(i)) if out is None else out.when(c <= edge, F.lit(i))
    return out.otherwise(F.lit(len(edges)))


def bucket_rates(df: DataFrame, value_col: str, edges: Sequence[float], metric: Column,
                 band_col: str = "band", count_col: str = "employees",
                 rate_col: str = "above_pct") -> DataFrame:
    """Rows per right-closed band and the percentage of them where ``metric`` is true.

    Every band appears, empty ones with count 0 and a NULL rate; one pass over the data.
    """
    spark = df.sparkSession
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(band_of(F.col(value_col), edges).alias(band_col))
        .agg(F.count(F.lit(1)).alias(count_col), F.count_if(F.coalesce(metric, F.lit(False))).alias("__hits"))
    )
    bands = spark.range(len(edges) + 1).select(F.col("id").cast("int").alias(band_col))
    return (
        bands.join(counted, band_col, "left")
        .select(
            F.col(band_col),
            F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col),
            F.try_divide(F.col("__hits") * 100.0, F.col(count_col)).alias(rate_col),
        )
    )


def observed_total(df: DataFrame, *aggs: Column, name: str = "observed") -> tuple[DataFrame, Observation]:
    """Attaches aggregates that are gathered while ``df`` is consumed by some other action.

    Returns the observed frame and the :class:`Observation`; read
    ``observation.get`` after the action (for example a write) has run.
    """
    obs = Observation(name)
    return df.observe(obs, *aggs), obs


def vector_sum(df: DataFrame, keys: Sequence[str], vector_col: str, initial: Sequence[float],
               out_col: str = "vector") -> DataFrame:
    """Element-wise sum of an array column per group, added to a starting vector.

    Arrays are exploded to (position, value) pairs and summed with partial
    aggregation, so no group's arrays are ever gathered in one place; only the
    final vector (of the starting vector's length) is assembled per group.
    """
    size = len(initial)
    start = F.array(*[F.lit(v) for v in initial])
    sums = (
        df.select(*keys, F.posexplode_outer(vector_col).alias("__pos", "__val"))
        .groupBy(*keys, "__pos")
        .agg(F.sum("__val").alias("__sum"))
    )
    per_key = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.when(F.col("__pos").isNotNull(), F.struct("__pos", "__sum")))).alias("__m"))
    return per_key.select(
        *keys,
        F.transform(start, lambda x, i: x + F.coalesce(F.element_at(F.col("__m"), i), F.lit(0))).alias(out_col)
        if size else start.alias(out_col),
    )


def column_vector_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str], initial: Sequence[int] | None = None,
                      out_col: str = "totals") -> DataFrame:
    """Per group, the array of column sums ``initial[i] + sum(cols[i])``; NULLs add nothing."""
    initial = list(initial) if initial is not None else [0] * len(cols)
    sums = [F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)) for c in cols]
    return df.groupBy(*keys).agg(
        F.array(*[F.lit(s).cast("bigint") + v for s, v in zip(initial, sums)]).alias(out_col)
    )


def concat_by(df: DataFrame, key: str, text_col: str, order_cols: Sequence[str], sep: str = "\n",
              out_col: str = "text") -> DataFrame:
    """Joins the texts of each key in the given order; NULL texts are skipped.

    Each group is one output value, so a group's texts are assembled in one task;
    this suits natural units such as a conversation.
    """
    items = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order_cols], F.col(text_col).alias("__t"))))
    return df.groupBy(key).agg(
        F.when(F.count(text_col) > 0, F.array_join(F.transform(items, lambda s: s["__t"]), sep)).alias(out_col),
        F.count(F.lit(1)).alias("rows"),
    )


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each column, as rows.

    All statistics come from one aggregation pass over the data.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            exact_mean(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").cast("bigint").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ])
    return wide.select(F.inline(rows))
