"""Extension points for custom Python logic.

The library's own jobs use native Spark expressions only. These helpers are for
callers who need their own Python logic; all of them move data between the JVM
and Python in Arrow batches rather than row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scalar_udf(fn: Callable, return_type: T.DataType | str = T.StringType()) -> Callable[..., Column]:
    """A Python function over one or more columns, evaluated in Arrow batches."""
    return F.udf(fn, return_type, useArrow=True)


def vectorized_udf(fn: Callable[..., pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """A pandas Series -> Series function, applied to whole Arrow batches."""
    return F.pandas_udf(fn, return_type)


def sql_udf(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str = T.StringType()) -> None:
    """Registers a Python function for use in batch or streaming SQL under ``name``."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def pandas_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Applies a pandas DataFrame -> DataFrame function to each Arrow batch of every partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def group_aggregate(df: DataFrame, keys: Sequence[str], value_col: str, fn: Callable[[pd.Series], object],
                    return_type: T.DataType | str, out_col: str = "value") -> DataFrame:
    """A user-defined combine per key: ``fn`` receives all values of one group as a Series.

    Each group's values are held in one task's memory, so use it for groups of
    bounded size; prefer native aggregates for large groups.
    """

    def combine(values: pd.Series) -> float:
        return fn(values)

    agg = F.pandas_udf(combine, return_type)
    return df.groupBy(*keys).agg(agg(F.col(value_col)).alias(out_col))


def table_function(handler: type, return_type: T.StructType | str):
    """A Python table function: one input row in, any number of rows out (use with a lateral join)."""
    return F.udtf(handler, returnType=return_type, useArrow=True)
