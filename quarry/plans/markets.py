"""Daily stock quote jobs: column profiles and weighted yearly leaders.

The streaming quote jobs (falling days, wide ranges, running extremes and
averages) live in ``quarry.streaming.jobs`` and share the filters below.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.core import exact_mean, utc_date
from quarry.operators.aggregates import numeric_profile
from quarry.sources.tables import read_table

QUOTE_NUMERIC_COLUMNS = ["Open", "High", "Low", "Close", "AdjClose", "Volume"]


def profile_quotes(quotes: DataFrame, cols: Sequence[str] = QUOTE_NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each numeric column."""
    return numeric_profile(quotes, cols)


def weighted_quote_leaders(quotes: DataFrame, year: int = 2025, weights: Sequence[float] = (1, 2, 1),
                           limit: float = 70) -> DataFrame:
    """Tickers whose weighted score of yearly mean open, close and high is strictly above ``limit``."""
    start = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)
    # A range on the stored instant (UTC year bounds) is evaluated by the Parquet scan.
    rows = quotes.where((F.col("Date") >= F.lit(start)) & (F.col("Date") < F.lit(end)))
    means = rows.groupBy("Name").agg(
        exact_mean("Open").alias("avg_open"), exact_mean("Close").alias("avg_close"), exact_mean("High").alias("avg_high")
    )
    w_open, w_close, w_high = weights
    score = (F.lit(w_open) * F.col("avg_open") + F.lit(w_close) * F.col("avg_close")
             + F.lit(w_high) * F.col("avg_high")) / F.lit(sum(weights))
    return means.withColumn("score", score.cast("double")).where(F.col("score") > limit)


def monthly_price_bars(quotes: DataFrame) -> DataFrame:
    """Per ticker and month: first open, highest high, lowest low, last close and traded volume.

    Repeated rows of a day are merged first, each price to its greatest value and the low to its smallest. Days without
    a price are passed over when looking for the first open and the last close.
    """
    def known(price: str) -> Column:
        return F.when(~F.isnan(price), F.col(price))

    day = utc_date("Date").alias("day")
    days = quotes.groupBy("Name", day).agg(
        F.max(known("Open")).alias("open"), F.max(known("High")).alias("high"), F.min(known("Low")).alias("low"),
        F.max(known("Close")).alias("close"), F.max("Volume").alias("volume"))
    return days.groupBy("Name", F.trunc("day", "month").alias("month")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("day"))).alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", F.when(F.col("close").isNotNull(), F.col("day"))).alias("close"),
        F.sum("volume").alias("volume"))


def falling_days(quotes: DataFrame) -> DataFrame:
    """Trading days on which a ticker opened above its close; NULL prices never qualify."""
    return quotes.where(F.col("Open") > F.col("Close"))


def wide_range_days(quotes: DataFrame, limit: float = 10) -> DataFrame:
    """Days whose high exceeded the low by more than ``limit``, with that spread."""
    spread: Column = F.col("High") - F.col("Low")
    return quotes.where(spread > limit).select("Name", "Date", "High", "Low", spread.alias("spread"))


def close_open_delta(quotes: DataFrame, minimum: float | None = 10) -> DataFrame:
    """Close minus open per ticker-day, optionally only moves strictly above ``minimum``."""
    delta = F.col("Close") - F.col("Open")
    out = quotes.select("Name", "Date", "Open", "Close", delta.alias("delta")).where(F.col("delta").isNotNull())
    return out.where(F.col("delta") > minimum) if minimum is not None else out


def run_profile_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_quotes(read_table(spark, base_dir, "quotes"))


def run_monthly_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_price_bars(read_table(spark, base_dir, "quotes"))


def run_weighted_quote_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return weighted_quote_leaders(read_table(spark, base_dir, "quotes"))


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

# Standard deviations agree with this only to rounding, so it serves tests with a tolerance.
PROFILE_QUOTES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", COUNT({c}) AS "count",
       CAST(SUM(CAST(CAST({c} AS DOUBLE) AS DECIMAL(18,6))) AS DOUBLE) / COUNT({c}) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max
FROM quotes""" for c in QUOTE_NUMERIC_COLUMNS
)

WEIGHTED_QUOTE_LEADERS_SQL = """
WITH m AS (
  SELECT Name,
         CAST(SUM(CAST(Open AS DECIMAL(18,6))) AS DOUBLE) / COUNT(Open) AS avg_open,
         CAST(SUM(CAST(Close AS DECIMAL(18,6))) AS DOUBLE) / COUNT(Close) AS avg_close,
         CAST(SUM(CAST(High AS DECIMAL(18,6))) AS DOUBLE) / COUNT(High) AS avg_high
  FROM quotes WHERE year(Date AT TIME ZONE 'UTC') = 2025 GROUP BY Name)
SELECT *, (1 * avg_open + 2 * avg_close + 1 * avg_high) / 4 AS score FROM m
WHERE (1 * avg_open + 2 * avg_close + 1 * avg_high) / 4 > 70"""

MONTHLY_PRICE_BARS_SQL = """
WITH q AS (SELECT Name, CAST("Date" AS DATE) AS day, nullif(Open, 'nan') AS o, nullif(High, 'nan') AS h, nullif(Low, 'nan') AS l,
                  nullif("Close", 'nan') AS c, Volume AS v FROM quotes),
d AS (SELECT Name, day, max(o) AS o, max(h) AS h, min(l) AS l, max(c) AS c, max(v) AS v FROM q GROUP BY ALL)
SELECT Name, CAST(date_trunc('month', day) AS DATE) AS month, first(o ORDER BY day) FILTER (WHERE o IS NOT NULL) AS open, max(h) AS high,
       min(l) AS low, last(c ORDER BY day) FILTER (WHERE c IS NOT NULL) AS close, CAST(sum(v) AS BIGINT) AS volume
FROM d GROUP BY ALL"""
