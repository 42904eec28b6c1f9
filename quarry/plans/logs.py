"""Service log jobs: errors grouped by what they say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.core import parse_iso_instant
from quarry.plans.texts import WHITE_SPACE
from quarry.sources.tables import read_table

# An error line: instant, level in any case, service and message, parted by single spaces.
ERROR_LINE = (r"(?s)^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z) [Ee][Rr][Rr][Oo][Rr] ("
              + WHITE_SPACE.replace("[", "[^", 1) + ") (.+)")
MICROS_PER_HOUR = 3_600_000_000


def error_lines(lines: DataFrame) -> DataFrame:
    """The lines that report an error, with instant, service and message; all others are left out."""
    found = lines.where(F.col("value").rlike(ERROR_LINE)).select("file_name", *[
        F.regexp_extract("value", ERROR_LINE, i + 1).alias(name) for i, name in enumerate(("time", "service", "message"))])
    return found.select("file_name", parse_iso_instant("time").alias("instant"), "service", "message").where("instant IS NOT NULL")


def recurring_log_errors(lines: DataFrame) -> DataFrame:
    """Per service and message, numbers aside: how often the error came, in how many files, since when, and its worst hour.

    Lines are counted per hour and per file inside each task first, so an outage that fills the logs with one message
    sends few rows on.
    """
    micros = F.unix_micros("instant")
    errors = error_lines(lines).select("service", F.regexp_replace("message", "[0-9]+", "#").alias("pattern"), "file_name", "instant",
                                       (micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))).alias("hour"))
    service, pattern, hour, file_name = (F.col(c) for c in ("service", "pattern", "hour", "file_name"))
    counted = errors.groupingSets([[service, pattern, hour], [service, pattern, file_name]], service, pattern, hour, file_name).agg(
        F.count("*").alias("n"), F.min("instant").alias("first"), F.max("instant").alias("last"))
    by_hour = hour.isNotNull()
    worst = F.max(F.when(by_hour, F.struct("n", (-hour).alias("back"))))
    return counted.groupBy("service", "pattern").agg(
        F.sum(F.when(by_hour, F.col("n"))).alias("errors"), F.count(file_name).alias("files"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.timestamp_micros(-worst["back"]).alias("worst_hour"), worst["n"].alias("worst_hour_errors"))


def run_recurring_log_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurring_log_errors(read_table(spark, base_dir, "log_lines"))


# The same result as SQL, for checks in DuckDB.
RECURRING_LOG_ERRORS_SQL = r"""
WITH m AS (SELECT file_name, regexp_extract(value, '(?s)^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z) (?i:ERROR) ([^\s\x0B\x1C-\x1F\x85\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{3000}]+) (.+)',
                                           ['time', 'service', 'message']) AS m FROM log_lines),
e AS (SELECT file_name, m.service, regexp_replace(m.message, '[0-9]+', '#', 'g') AS pattern,
             try_strptime(m.time, '%Y-%m-%dT%H:%M:%S.%gZ') AS t FROM m WHERE m.message <> ''),
h AS (SELECT service, pattern, date_trunc('hour', t) AS worst_hour, count(*) AS worst_hour_errors FROM e WHERE t IS NOT NULL GROUP BY service, pattern, date_trunc('hour', t)
      QUALIFY row_number() OVER (PARTITION BY service, pattern ORDER BY count(*) DESC, date_trunc('hour', t)) = 1)
SELECT service, pattern, count(*) AS errors, count(DISTINCT file_name) AS files, min(t) AS first_seen, max(t) AS last_seen,
       any_value(worst_hour) AS worst_hour, any_value(worst_hour_errors) AS worst_hour_errors
FROM e JOIN h USING (service, pattern) WHERE t IS NOT NULL GROUP BY service, pattern"""
