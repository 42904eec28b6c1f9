"""Scheduled flight jobs: yearly delay summary, worst delays, carrier means and quantiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.core import exact_mean, exact_total
from quarry.sources.tables import read_table

# Relative rank error of the approximate quantiles is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def delay_summary(flights: DataFrame, year: int = 2025) -> DataFrame:
    """Total distance and flights over all years; delayed departures of ``year`` and their share.

    The share divides by the flights of all years, as the original report does.
    One aggregation pass.
    """
    in_year = F.col("flight_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    delayed = in_year & (F.col("departure_delay") > 0)
    out = flights.agg(
        exact_total("distance").alias("total_distance"),
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.coalesce(delayed, F.lit(False))).alias("delayed_flights"),
    )
    return out.withColumn(
        "delayed_pct", F.try_divide(F.col("delayed_flights").cast("double"), F.col("flights").cast("double")) * 100
    )


def airport_punctuality(flights: DataFrame) -> DataFrame:
    """Per airport and year: flights, delayed departures, their share, and its change from the calendar year before.

    The share is one of the same year's flights. A year without flights leaves the next one without a change: the
    window looks back by the number of the year, not by rows.
    """
    delay = F.col("departure_delay")
    years = flights.groupBy("origin", F.year("flight_date").alias("year")).agg(
        F.count("*").alias("flights"), F.count_if((delay > 0) & ~F.isnan(delay)).alias("delayed_flights")
    ).withColumn("delayed_pct", F.col("delayed_flights") / F.col("flights") * 100)
    year_before = Window.partitionBy("origin").orderBy("year").rangeBetween(-1, -1)
    return years.withColumn("change_pct", F.col("delayed_pct") - F.first("delayed_pct").over(year_before))


def top_delayed_flights(flights: DataFrame, year: int = 2025, k: int = 5) -> DataFrame:
    """The ``k`` worst positive departure delays of ``year``, with a full tiebreak.

    A sort followed by a limit runs as a per-partition top-k and one small merge.
    """
    in_year = F.col("flight_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    rows = flights.where(in_year & (F.col("departure_delay") > 0))
    ordered = rows.orderBy(
        F.col("departure_delay").desc(), "flight_date", "airline", "flight_number", "origin", "destination"
    )
    return ordered.limit(k).select("flight_date", "airline", "flight_number", "origin", "destination", "departure_delay")


def delay_by_carrier(flights: DataFrame) -> DataFrame:
    """Mean departure delay per carrier, early departures included, highest first."""
    return (
        flights.groupBy("airline").agg(exact_mean("departure_delay").alias("departure_delay"))
        .orderBy(F.col("departure_delay").desc())
    )


def approx_delay_quantiles(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile departure delay per carrier (actual observed values)."""
    q = F.percentile_approx("departure_delay", [0.5, 0.95], accuracy)
    return flights.groupBy("airline").agg(q.alias("q")).select(
        "airline", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def run_delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return delay_summary(read_table(spark, base_dir, "flights"))


def run_airport_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    return airport_punctuality(read_table(spark, base_dir, "flights"))


def run_top_delayed_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_delayed_flights(read_table(spark, base_dir, "flights"))


def run_delay_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    return delay_by_carrier(read_table(spark, base_dir, "flights"))


def run_approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_delay_quantiles(read_table(spark, base_dir, "flights"))


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

DELAY_SUMMARY_SQL = """
SELECT CAST(SUM(CAST(distance AS DECIMAL(18,6))) AS DOUBLE) AS total_distance,
       COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE year(flight_date) = 2025 AND departure_delay > 0) AS delayed_flights,
       CAST(COUNT(*) FILTER (WHERE year(flight_date) = 2025 AND departure_delay > 0) AS DOUBLE)
         / CAST(COUNT(*) AS DOUBLE) * 100 AS delayed_pct
FROM flights"""

TOP_DELAYED_FLIGHTS_SQL = """
SELECT flight_date, airline, flight_number, origin, destination, departure_delay FROM flights
WHERE year(flight_date) = 2025 AND departure_delay > 0
ORDER BY departure_delay DESC, flight_date, airline, flight_number, origin, destination
LIMIT 5"""

DELAY_BY_CARRIER_SQL = """
SELECT airline, CAST(SUM(CAST(departure_delay AS DECIMAL(18,6))) AS DOUBLE) / COUNT(departure_delay) AS departure_delay
FROM flights GROUP BY airline"""

AIRPORT_PUNCTUALITY_SQL = """
WITH y AS (SELECT origin, CAST(year(flight_date) AS INTEGER) AS year, count(*) AS flights,
                  count(*) FILTER (WHERE departure_delay > 0 AND NOT isnan(departure_delay)) AS delayed_flights
           FROM flights GROUP BY ALL),
p AS (SELECT *, delayed_flights / flights * 100 AS delayed_pct FROM y)
SELECT p.*, p.delayed_pct - b.delayed_pct AS change_pct
FROM p LEFT JOIN p b ON b.origin = p.origin AND b.year = p.year - 1"""
