"""Shop basket event jobs: parallel-array flattening, last event per day, and the event document collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.core import parse_iso_instant, utc_date
from quarry.operators import documents
from quarry.operators.windows import latest_per_group
from quarry.session import job_dir
from quarry.sources import files
from quarry.sources.tables import read_table

DOCUMENT_FIELDS = ["event", "event_timestamp", "user", "fruit_id", "fruit_name"]


def flatten_basket_events(events: DataFrame) -> DataFrame:
    """One row per position of the fruit id array, paired with the fruit name at that position.

    The id array sets the length; a missing or shorter name array gives NULL
    names. Pairs are made by position, never as a cross product.
    """
    exploded = events.select("event", "event_timestamp", "user", "fruit_name",
                             F.posexplode("fruit_id").alias("pos", "fruit_id"))
    return exploded.select(
        "event", "event_timestamp", "user", "fruit_id", F.get(F.col("fruit_name"), F.col("pos")).alias("fruit_name")
    )


def latest_event_per_day(events: DataFrame) -> DataFrame:
    """The event with the latest instant of each UTC day; ties go to the smallest user, then event."""
    parsed = events.select(
        "event_timestamp", "user", "event", parse_iso_instant("event_timestamp").alias("instant")
    ).where(F.col("instant").isNotNull())
    parsed = parsed.withColumn("day", utc_date(F.col("instant")))
    best = latest_per_group(parsed, "day", "instant", ["user", "event", "event_timestamp"])
    return best.select("day", "event_timestamp", "user", "event")


def open_baskets(events: DataFrame) -> DataFrame:
    """What each user has put in the basket and not yet checked out: fruit, pieces and when one was last put in.

    Equal rows are one event. Only what happened after the user's last checkout counts. Every piece put in adds one
    and every piece taken out takes one away, so the order in which events arrive doesn't matter.
    """
    parsed = events.distinct().select("user", F.lower("event").alias("event"), "fruit_id",
                                      parse_iso_instant("event_timestamp").alias("instant")).where("instant IS NOT NULL")
    checkouts = parsed.where("event = 'checkout'").groupBy(F.col("user").alias("buyer")).agg(F.max("instant").alias("paid_at"))
    moved = parsed.where("event IN ('add_to_basket', 'remove_from_basket')").join(
        checkouts, F.col("user") == F.col("buyer"), "left").where("paid_at IS NULL OR instant > paid_at")
    put_in = F.col("event") == "add_to_basket"
    return moved.select("user", "event", "instant", F.explode("fruit_id").alias("fruit_id")).where("fruit_id IS NOT NULL").groupBy(
        "user", "fruit_id").agg(F.sum(F.when(put_in, 1).otherwise(-1)).alias("quantity"),
                                F.max(F.when(put_in, F.col("instant"))).alias("last_added")).where("quantity > 0")


def export_basket_documents(events: DataFrame, condition: Column | None = None) -> DataFrame:
    """Matching events as one compact JSON object per row (NULL fields left out)."""
    matches = documents.find(events, condition)
    return matches.select(F.to_json(F.struct(*DOCUMENT_FIELDS)).alias("json"))


# ----------------------------------------------------------------- jobs


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "basket_events")


def run_flatten_basket_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_basket_events(_events(spark, base_dir))


def run_latest_event_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_event_per_day(_events(spark, base_dir))


def run_open_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_baskets(_events(spark, base_dir))


def run_export_basket_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes checkout events as JSON Lines text and returns the lines read back."""
    path = f"{job_dir(spark, 'basket_documents')}/json"
    lines = export_basket_documents(_events(spark, base_dir), F.col("event") == "checkout")
    files.write_text(lines, path)
    return spark.read.text(path).select(F.col("value").alias("json"))


def store_collection(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Stores the events once as a document collection with ids, and returns it read back."""
    documents.with_ids(events, DOCUMENT_FIELDS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def apply_basket_changes(collection: DataFrame, changes: DataFrame) -> DataFrame:
    """The basket collection after an ordered batch of document changes."""
    return documents.apply_changes(collection, changes)


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

FLATTEN_BASKET_EVENTS_SQL = """
SELECT event, event_timestamp, "user", fruit_id[i] AS fruit_id, fruit_name[i] AS fruit_name
FROM (SELECT *, generate_subscripts(fruit_id, 1) AS i FROM basket_events)"""

LATEST_EVENT_PER_DAY_SQL = """
WITH p AS (SELECT event_timestamp, "user", event,
                  strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS instant FROM basket_events),
r AS (SELECT *, row_number() OVER (PARTITION BY CAST(instant AS DATE)
                                   ORDER BY instant DESC, "user", event, event_timestamp) AS rn FROM p)
SELECT CAST(instant AS DATE) AS day, event_timestamp, "user", event FROM r WHERE rn = 1"""

OPEN_BASKETS_SQL = """
WITH e AS (SELECT DISTINCT * FROM basket_events),
p AS (SELECT "user", lower(event) AS event, fruit_id, try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS instant FROM e),
c AS (SELECT "user", max(instant) AS paid_at FROM p WHERE event = 'checkout' GROUP BY "user"),
m AS (SELECT p."user", event, instant, unnest(fruit_id) AS fruit_id FROM p LEFT JOIN c ON c."user" = p."user"
      WHERE event IN ('add_to_basket', 'remove_from_basket') AND instant IS NOT NULL AND (paid_at IS NULL OR instant > paid_at))
SELECT "user", fruit_id, count(*) FILTER (WHERE event = 'add_to_basket') - count(*) FILTER (WHERE event <> 'add_to_basket') AS quantity,
       max(instant) FILTER (WHERE event = 'add_to_basket') AS last_added
FROM m WHERE fruit_id IS NOT NULL GROUP BY ALL HAVING quantity > 0"""

EXPORT_BASKET_DOCUMENTS_SQL = """
SELECT '{' || array_to_string(list_filter([
         CASE WHEN event IS NOT NULL THEN '"event":' || to_json(event) END,
         CASE WHEN event_timestamp IS NOT NULL THEN '"event_timestamp":' || to_json(event_timestamp) END,
         CASE WHEN "user" IS NOT NULL THEN '"user":' || to_json("user") END,
         CASE WHEN fruit_id IS NOT NULL THEN '"fruit_id":' || to_json(fruit_id) END,
         CASE WHEN fruit_name IS NOT NULL THEN '"fruit_name":' || to_json(fruit_name) END
       ], lambda x: x IS NOT NULL), ',') || '}' AS json
FROM basket_events WHERE event = 'checkout'"""
