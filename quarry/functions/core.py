"""Column expressions shared by the jobs.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Texts that mean "no value" in the raw exports, besides SQL NULL.
MISSING_TOKENS = ("", "NULL", "NA", "N/A", "NaN")

# A signed or unsigned run of decimal digits, optionally surrounded by white space.
INTEGER_FIELD = r"\s*[+-]?[0-9]+\s*"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_FIELD = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*"

# Scale used for exact sums of money and prices: values keep twelve decimals (and sums stay below 10^26).
EXACT_SCALE = 12


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: ColumnOrName) -> Column:
    """The text as a 64-bit integer when it is digits with an optional sign, else NULL.

    Surrounding white space and leading zeros are accepted; ``12.0``, ``#12``,
    ``N/A``, empty text and values beyond 64 bits give NULL.
    """
    col = _col(c)
    # The format is checked first, so the cast only sees digit strings (NULL only on overflow).
    return F.when(col.rlike(f"^{INTEGER_FIELD}$"), col.try_cast("bigint"))


def strict_double(c: ColumnOrName) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    col = _col(c)
    return F.when(col.rlike(f"^{DECIMAL_FIELD}$"), col.try_cast("double"))


def is_missing_text(c: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when a text value is NULL or exactly one of the missing-value tokens."""
    col = _col(c)
    return col.isNull() | col.isin(list(tokens))


def sentinel_to_null(c: ColumnOrName, token: str = "NULL") -> Column:
    """NULL where the text equals ``token`` exactly, the value otherwise."""
    col = _col(c)
    return F.when(col != F.lit(token), col).when(col.isNull(), F.lit(None).cast("string"))


def exact_sum(c: ColumnOrName, scale: int = EXACT_SCALE) -> Column:
    """Sum of a double column computed exactly in fixed point (as a decimal).

    A double sum depends on the order rows arrive in; a fixed-point sum does not,
    so the result is identical on every run and every partitioning.
    """
    return F.sum(_col(c).cast(f"decimal(38,{scale})"))


def exact_mean(c: ColumnOrName, scale: int = EXACT_SCALE) -> Column:
    """Mean of the non-null values as a double, from an exact fixed-point sum."""
    col = _col(c)
    return exact_sum(col, scale).cast("double") / F.count(col)


def exact_total(c: ColumnOrName, scale: int = EXACT_SCALE) -> Column:
    """Exact sum of a double column, returned as a double (NULL when no value)."""
    return exact_sum(c, scale).cast("double")


def integer_mean(c: ColumnOrName) -> Column:
    """Mean of an integer column: exact integer sum divided by the count."""
    col = _col(c)
    return F.sum(col.cast("decimal(38,0)")).cast("double") / F.count(col)


def parse_timestamp(c: ColumnOrName, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp parsed from text with ``fmt``; NULL when the text does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_iso_instant(c: ColumnOrName) -> Column:
    """An ISO-8601 UTC instant such as ``2024-01-01T07:06:59.854Z``; NULL when malformed."""
    col = _col(c)
    well_formed = col.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$")
    return F.when(well_formed, F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][.SSSSSS][.SSS]X")))


def wall_clock(c: ColumnOrName, zone: str = "UTC") -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of an instant in ``zone``.

    Counted from the epoch rather than from the session's own wall clock, which shows one hour twice when summer time
    ends. Calendar rules so give the same answer on every cluster.
    """
    micros, day = F.unix_micros(_col(c)), F.lit(86_400_000_000)
    in_utc = F.date_from_unix_date(F.floor(micros / day).cast("int")).cast("timestamp_ntz") + F.make_dt_interval(
        secs=(F.pmod(micros, day) / 1_000_000).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), in_utc)


def utc_date(c: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(wall_clock(c, "UTC"))


def date_weekday_in_zone(c: ColumnOrName, zone: str) -> Column:
    """Weekday (Monday = 0) in ``zone`` of midnight UTC of a date."""
    midnight_utc = _col(c).cast("timestamp_ntz")
    return F.weekday(F.convert_timezone(F.lit("UTC"), F.lit(zone), midnight_utc))


def weekday_in_zone(c: ColumnOrName, zone: str) -> Column:
    """Weekday of an instant in ``zone``, Monday = 0 ... Sunday = 6."""
    return F.weekday(wall_clock(c, zone))


def change_case(c: ColumnOrName, case: str = "upper") -> Column:
    """Upper- or lower-cases text with full Unicode case mapping; NULL stays NULL."""
    if case not in ("upper", "lower"):
        raise ValueError(f"case must be 'upper' or 'lower', not {case!r}")
    return F.upper(_col(c)) if case == "upper" else F.lower(_col(c))


def recode(c: ColumnOrName, mapping: dict, otherwise=None) -> Column:
    """``CASE`` over exact values; unmatched values get ``otherwise`` (NULL by default)."""
    col = _col(c)
    out = None
    for key, value in mapping.items():
        out = F.when(col == F.lit(key), F.lit(value)) if out is None else out.when(col == F.lit(key), F.lit(value))
    return out.otherwise(F.lit(otherwise)) if otherwise is not None else out


def replace_patterns(c: ColumnOrName, pairs: Iterable[tuple[str, str]]) -> Column:
    """Regex replacements applied in the given order."""
    col = _col(c)
    for pattern, replacement in pairs:
        col = F.regexp_replace(col, pattern, replacement)
    return col


def split_field(c: ColumnOrName, sep: str, index: int) -> Column:
    """Field ``index`` (0-based) of the text split at the regex ``sep``; NULL when absent."""
    return F.get(F.split(_col(c), sep, -1), index)


def find_first(c: ColumnOrName, pattern: str, fallback_chars: int | None = 10) -> Column:
    """First match of ``pattern``; when there is none, the first ``fallback_chars`` characters.

    With ``fallback_chars=None`` the whole text is the fallback.
    """
    col = _col(c)
    match = F.regexp_extract(col, f"({pattern})", 1)
    fallback = col if fallback_chars is None else F.substring(col, 1, fallback_chars)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(match != "", match).otherwise(fallback)


def base_name(c: ColumnOrName) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_col(c), "/", -1)


def zip_by_first(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Pairs elements by position; the first array sets the length and the second pads with NULL."""
    a, b = _col(first), _col(second)
    return F.transform(a, lambda x, i: F.struct(x.alias("first"), F.get(b, i).alias("second")))


def format_record(template: str, *cols: ColumnOrName) -> Column:
    """A row rendered as text with a printf-style template."""
    return F.format_string(template, *[_col(c) for c in cols])


def to_json_line(*cols: ColumnOrName) -> Column:
    """One compact JSON object per row holding the given columns; NULL fields are left out."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))


def year_of(c: ColumnOrName) -> Column:
    """Year of a date, a timestamp or ISO date text."""
    col = _col(c)
    return F.year(col)


def element_of(c: ColumnOrName, key) -> Column:
    """0-based array element or map value; NULL when absent instead of an error."""
    col = _col(c)
    if isinstance(key, int):
        return F.get(col, key)
    return F.try_element_at(col, F.lit(key))
