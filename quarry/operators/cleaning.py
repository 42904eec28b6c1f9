"""Row-level cleaning steps: missing values, contracts, strict parsing of delimited text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.core import DECIMAL_FIELD, INTEGER_FIELD, MISSING_TOKENS, is_missing_text


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-cases every column name; refuses names that would collide."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"lower-cased column names collide: {df.columns}")
    return df.toDF(*lowered)


def missing_value(df: DataFrame, column: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when ``column`` is NULL, or a text equal to one of ``tokens``."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return is_missing_text(F.col(column), tokens)
    return F.col(column).isNull()


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None,
                    tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Drops rows with a missing value in any column of ``subset`` (all columns by default).

    A text field also counts as missing when it equals one of ``tokens``
    (empty, ``NULL``, ``NA``, ``N/A``, ``NaN`` by default).
    """
    cols = list(subset or df.columns)
    if not cols:
        return df
    condition = None
    for c in cols:
        miss = missing_value(df, c, tokens)
        condition = miss if condition is None else (condition | miss)
    return df.where(~condition)


def require_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keeps rows whose key columns are all non-NULL."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replaces NULL, and not NaN, in the named columns by the given constants of the columns' types."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})


@dataclass(frozen=True)
class Rule:
    """One named data rule: rows where ``broken`` is true carry ``reason``."""

    reason: str
    broken: Column


def enforce_contract(df: DataFrame, rules: Sequence[Rule], reasons_col: str = "reasons",
                     valid_col: str = "valid") -> DataFrame:
    """Annotates each row with the list of rules it breaks, in rule order, and a validity flag.

    The split into valid and rejected rows is then two filters on ``valid`` (or
    one partitioned write), so each row is checked once.
    """
    reasons = F.array_compact(F.array(*[F.when(r.broken, F.lit(r.reason)) for r in rules]))
    return df.withColumn(reasons_col, reasons).withColumn(valid_col, F.size(F.col(reasons_col)) == 0)


def missing_rule(column: str, tokens: Sequence[str] = MISSING_TOKENS, text: bool = True) -> Rule:
    """``<column>:missing`` when the value is NULL (or, for text, one of the missing-value tokens)."""
    broken = is_missing_text(F.col(column), tokens) if text else F.col(column).isNull()
    return Rule(f"{column.lower()}:missing", broken)


def max_length_rule(column: str, limit: int) -> Rule:
    """``<column>:too_long`` when the text has more than ``limit`` characters."""
    return Rule(f"{column.lower()}:too_long", F.coalesce(F.length(F.col(column)) > limit, F.lit(False)))


def parse_strict(df: DataFrame, line_col: str, schema: T.StructType, sep: str = ",",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Parses delimited lines against ``schema``; one bad or missing field voids the line.

    The line is split at every ``sep`` (no quoting). Fewer fields than the schema
    voids the line and extra fields are ignored. Integer fields must be signed or
    unsigned digit strings that fit their type after trimming white space;
    floating fields must be plain decimal numbers; text fields are kept as
    written. Header lines and blank lines therefore fail and are dropped.
    Columns named in ``keep`` are carried through unchanged.

    One regular expression checks the layout of the whole line; the fields of
    a well-formed line are then cast directly, so each line is scanned once.
    """
    literal = _regex_literal(sep)
    shapes = []
    for field in schema.fields:
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            shapes.append(INTEGER_FIELD)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            shapes.append(DECIMAL_FIELD)
        else:
            shapes.append(f"[^{literal}]*" if len(sep) == 1 else ".*?")
    line_shape = "^" + literal.join(shapes) + f"(?:{literal}.*)?$"
    split = df.select(*keep, F.split(F.col(line_col), literal, -1).alias("__parts"),
                      F.coalesce(F.col(line_col).rlike(line_shape), F.lit(False)).alias("__ok"))
    typed, numeric = [], []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("__parts"), i)
        if isinstance(field.dataType, (T.StringType,)):
            value = raw
        elif isinstance(field.dataType, (T.BinaryType, T.BooleanType, T.DateType, T.TimestampType)):
            value = raw.try_cast(field.dataType)
        else:
            value = F.when(F.col("__ok"), raw.try_cast(field.dataType))
            numeric.append((field.name, value))
        typed.append(value.alias(field.name))
    valid = F.col("__ok")
    for name, value in numeric:
        valid = valid & value.isNotNull()
    # A valid line becomes a one-element array and an invalid one NULL, which the explode drops. With no
    # filter to push below the projection, the line pattern and the split run once per line.
    record = F.when(valid, F.array(F.struct(*typed)))
    exploded = split.select(*keep, F.explode(record).alias("__r"))
    return exploded.select(*keep, *[F.col(f"__r.{f.name}").alias(f.name) for f in schema.fields])


def _regex_literal(sep: str) -> str:
    import re

    return re.escape(sep)
