"""Bike-share trip jobs: station summaries, station labels, calendar routing and format exports.

Station traffic is strongly skewed; every per-station result is a grouped
aggregate (combined partially on each task) or a join whose lookup side is the
small derived station list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.core import wall_clock
from quarry.session import job_dir
from quarry.sources import files
from quarry.sources.tables import RIDES_SCHEMA, read_table

MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_HOUR = 3_600_000_000


def duration_micros(started: str = "started_at", ended: str = "ended_at"):
    """Trip duration in microseconds (NULL when the end is missing; negative when it ends first)."""
    return F.unix_micros(F.col(ended)) - F.unix_micros(F.col(started))


def station_duration_summary(rides: DataFrame) -> DataFrame:
    """Longest and mean trip duration in minutes per start station id, to two decimals.

    Durations are summed exactly in microseconds, then divided.
    """
    us = duration_micros()
    out = rides.groupBy("start_station_id").agg(
        F.max(us).alias("__max_us"),
        F.sum(us.cast("decimal(38,0)")).alias("__sum_us"),
        F.count(us).alias("__n"),
    )
    return out.select(
        "start_station_id",
        F.round(F.col("__max_us") / MICROS_PER_MINUTE, 2).alias("max_duration"),
        F.round(F.col("__sum_us").cast("double") / F.col("__n") / MICROS_PER_MINUTE, 2).alias("avg_duration"),
    )


def station_pair_flows(rides: DataFrame) -> DataFrame:
    """Rides and mean duration (minutes, two decimals) per (start station, end station) pair with both ids."""
    us = duration_micros()
    pairs = rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    out = pairs.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("rides"), F.sum(us.cast("decimal(38,0)")).alias("__sum_us"), F.count(us).alias("__n")
    )
    return out.select(
        "start_station_id", "end_station_id", "rides",
        F.round(F.col("__sum_us").cast("double") / F.col("__n") / MICROS_PER_MINUTE, 2).alias("avg_duration"),
    )


def rides_per_start_station(rides: DataFrame) -> DataFrame:
    """Rides per start station name (NULL is one group), busiest first."""
    return rides.groupBy("start_station_name").agg(F.count(F.lit(1)).alias("num_rides")).orderBy(
        F.col("num_rides").desc()
    )


def station_list(rides: DataFrame) -> DataFrame:
    """Distinct (station id, name) pairs seen as trip starts, id present."""
    return rides.where(F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name")
    ).distinct()


def label_ride_stations(rides: DataFrame) -> DataFrame:
    """Each ride joined to the station list on its start and on its end station (both inner).

    A station listed under two names gives the ride one row per name on that
    side. The station list is tiny next to the rides; adaptive execution turns
    these joins into broadcasts at run time from its measured size, and splits
    hot stations otherwise.
    """
    stations = station_list(rides)
    start = stations.select(F.col("station_id").alias("__sid"), F.col("station_name").alias("start_station_name"))
    end = stations.select(F.col("station_id").alias("__eid"), F.col("station_name").alias("end_station_name"))
    trips = rides.select("ride_id", "start_station_id", "end_station_id")
    return (
        trips.join(start, trips["start_station_id"] == start["__sid"])
        .join(end, trips["end_station_id"] == end["__eid"])
        .select("ride_id", "start_station_id", "end_station_id", "start_station_name", "end_station_name")
    )


def route_rides_by_calendar(rides: DataFrame, zone: str = "UTC", window_start_hour: int = 15) -> DataFrame:
    """Labels each ride: monday / weekend / mid_week, inside the afternoon-to-midnight window, even minute."""
    local = wall_clock(F.col("started_at"), zone)
    dow = F.dayofweek(local)  # 1 = Sunday ... 7 = Saturday
    day_branch = F.when(dow == 2, "monday").when(dow.isin(1, 7), "weekend").otherwise("mid_week")
    return rides.select(
        "ride_id", "started_at",
        day_branch.alias("day_branch"),
        (F.hour(local) >= window_start_hour).alias("in_window"),
        (F.minute(local) % 2 == 0).alias("even_minute"),
    )


def night_ride_totals(rides: DataFrame, begins: int = 22, ends: int = 6) -> DataFrame:
    """Rides per night and rider type; a night runs from one hour to another of the next day (UTC).

    A ride after midnight belongs to the night that began the day before. Rows of one ride id are copies.
    """
    start = wall_clock(F.col("started_at"), "UTC")
    night = F.when(F.hour(start) >= begins, F.to_date(start)).when(F.hour(start) < ends, F.date_sub(F.to_date(start), 1))
    return rides.select(night.alias("night"), "member_casual", "ride_id").where("night IS NOT NULL").distinct().groupBy(
        "night", "member_casual").agg(F.count("*").alias("rides"))


def bikes_in_use(rides: DataFrame) -> DataFrame:
    """Per UTC day, the greatest number of rides under way at one instant, and the first instant with that number.

    A start adds one and an end takes one away. Changes are summed per instant and then per hour; an hour takes over the
    number of bikes out at its start, so only one row per hour is ever put in a single order. Every midnight counts as a
    change of 0, which gives days without a start or an end their row. Rows of one ride id are copies.
    """
    trips = rides.where("ended_at > started_at").groupBy("ride_id").agg(
        F.min(F.struct(F.unix_micros("started_at").alias("starts"), F.unix_micros("ended_at").alias("ends"))).alias("trip")).select("trip.*")
    changes = trips.select(F.inline(F.array(F.struct(F.col("starts").alias("at"), F.lit(1).alias("change")),
                                            F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))))
    day = F.lit(24 * MICROS_PER_HOUR)
    midnights = changes.agg(F.floor(F.min("at") / day).alias("first"), F.floor(F.max("at") / day).alias("last")).select(
        F.explode(F.transform(F.sequence("first", "last"), lambda n: n * day)).alias("at"), F.lit(0).alias("change"))
    instants = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn(
        "hour", F.floor(F.col("at") / MICROS_PER_HOUR))
    hours = instants.groupBy("hour").agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    out = hours.select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("out"))
    rising = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    counted = instants.join(out, "hour").select("at", (F.col("out") + rising).alias("rides"))
    peak = F.max(F.struct("rides", (-F.col("at")).alias("back")))
    return counted.groupBy(F.floor(F.col("at") / day).cast("int").alias("n")).agg(peak.alias("peak")).where("peak.rides > 0").select(
        F.date_from_unix_date("n").alias("day"), F.col("peak.rides").alias("peak_rides"), F.timestamp_micros(-F.col("peak.back")).alias("peak_at"))


def export_rides(rides: DataFrame, root: str) -> dict[str, str]:
    """Writes the rides as CSV with a header, JSON Lines, text of ride ids, Avro and Parquet.

    Every target must be new; returns the folder of each format.
    """
    paths = {fmt: f"{root}/{fmt}" for fmt in ("parquet", "csv", "json", "text", "avro")}
    files.write_parquet(rides, paths["parquet"])
    copy = rides.sparkSession.read.parquet(paths["parquet"])
    files.write_csv(copy, paths["csv"])
    files.write_json(copy, paths["json"])
    files.write_text(copy.select("ride_id"), paths["text"])
    files.write_avro(copy, paths["avro"])
    return paths


# ----------------------------------------------------------------- jobs


def _rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rides")


def run_station_duration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reads, summarises and writes the summary as Parquet in one job; returns the written rows."""
    path = f"{job_dir(spark, 'station_durations')}/summary"
    files.write_parquet(station_duration_summary(_rides(spark, base_dir)), path)
    return spark.read.parquet(path)


def run_station_pair_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_pair_flows(_rides(spark, base_dir))


def run_rides_per_start_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides_per_start_station(_rides(spark, base_dir))


def run_label_ride_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_ride_stations(_rides(spark, base_dir))


def run_night_ride_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return night_ride_totals(read_table(spark, base_dir, "rides"))


def run_bikes_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    return bikes_in_use(_rides(spark, base_dir))


def run_route_rides_by_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_rides_by_calendar(_rides(spark, base_dir))


def run_export_rides_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = export_rides(_rides(spark, base_dir), job_dir(spark, "rides_export"))
    return spark.read.schema(RIDES_SCHEMA).parquet(paths["parquet"])


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

STATION_DURATION_SUMMARY_SQL = """
WITH d AS (SELECT start_station_id, epoch_us(ended_at) - epoch_us(started_at) AS us FROM rides)
SELECT start_station_id,
       CAST(round(CAST(max(us) / 60000000.0 AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_duration,
       CAST(round(CAST(CAST(SUM(CAST(us AS DECIMAL(38,0))) AS DOUBLE) / COUNT(us) / 60000000.0 AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_duration
FROM d GROUP BY start_station_id"""

RIDES_PER_START_STATION_SQL = """
SELECT start_station_name, COUNT(*) AS num_rides FROM rides GROUP BY start_station_name"""

LABEL_RIDE_STATIONS_SQL = """
WITH s AS (SELECT DISTINCT start_station_id AS id, start_station_name AS name FROM rides
           WHERE start_station_id IS NOT NULL)
SELECT r.ride_id, r.start_station_id, r.end_station_id, a.name AS start_station_name, b.name AS end_station_name
FROM rides r JOIN s a ON r.start_station_id = a.id JOIN s b ON r.end_station_id = b.id"""

ROUTE_RIDES_BY_CALENDAR_SQL = """
SELECT ride_id, started_at,
       CASE WHEN isodow(started_at AT TIME ZONE 'UTC') = 1 THEN 'monday'
            WHEN isodow(started_at AT TIME ZONE 'UTC') IN (6, 7) THEN 'weekend'
            ELSE 'mid_week' END AS day_branch,
       hour(started_at AT TIME ZONE 'UTC') >= 15 AS in_window,
       minute(started_at AT TIME ZONE 'UTC') % 2 = 0 AS even_minute
FROM rides"""

EXPORT_RIDES_FORMATS_SQL = "SELECT * FROM rides"

STATION_PAIR_FLOWS_SQL = """
WITH d AS (SELECT start_station_id, end_station_id, epoch_us(ended_at) - epoch_us(started_at) AS us FROM rides
           WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL)
SELECT start_station_id, end_station_id, COUNT(*) AS rides,
       CAST(round(CAST(CAST(SUM(CAST(us AS DECIMAL(38,0))) AS DOUBLE) / COUNT(us) / 60000000.0 AS DECIMAL(38,10)), 2)
            AS DOUBLE) AS avg_duration
FROM d GROUP BY start_station_id, end_station_id"""

NIGHT_RIDE_TOTALS_SQL = """
WITH n AS (SELECT DISTINCT ride_id, member_casual, CAST(started_at - INTERVAL 6 HOUR AS DATE) AS night, hour(started_at) AS h FROM rides)
SELECT night, member_casual, count(*) AS rides FROM n WHERE h >= 22 OR h < 6 GROUP BY ALL"""

BIKES_IN_USE_SQL = """
WITH r AS (SELECT DISTINCT ride_id, started_at AT TIME ZONE 'UTC' AS a, ended_at AT TIME ZONE 'UTC' AS b FROM rides WHERE ended_at > started_at),
d AS (SELECT unnest(generate_series(date_trunc('day', min(a)), max(b), INTERVAL 1 DAY)) AS t FROM r),
c AS (SELECT t, sum(n) AS n FROM (SELECT a AS t, 1 AS n FROM r UNION ALL SELECT b, -1 FROM r UNION ALL SELECT t, 0 FROM d) GROUP BY t),
u AS (SELECT t, CAST(sum(n) OVER (ORDER BY t) AS BIGINT) AS n FROM c)
SELECT CAST(t AS DATE) AS day, n AS peak_rides, t AS peak_at FROM u WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) = 1"""
