"""Word frequencies, comments, nights, price bars, visits and matched notices: SQL, and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import markets, rides, texts
from quarry.sources.tables import BASKET_EVENTS_SCHEMA, PAYMENT_NOTICES_SCHEMA, PAYMENTS_SCHEMA
from quarry.streaming import core, jobs
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (texts.run_word_document_frequency, texts.WORD_DOCUMENT_FREQUENCY_SQL),
    (rides.run_night_ride_totals, rides.NIGHT_RIDE_TOTALS_SQL),
    (markets.run_monthly_price_bars, markets.MONTHLY_PRICE_BARS_SQL),
    (jobs.run_stream_basket_sessions, jobs.STREAM_BASKET_SESSIONS_SQL),
    (jobs.run_stream_match_notices, jobs.STREAM_MATCH_NOTICES_SQL),
])
def test_against_sql(spark, data_root, scale, fn, sql):
    assert_same_rows(fn(spark, f"{data_root}/{scale}"), duckdb_frame(f"{data_root}/{scale}", sql), rel=0)


def test_words_are_what_stands_between_white_space(spark):
    rows = spark.createDataFrame([("a\xa0b a A,\x1cb\x85",), ("b​c a",), (None,), (" \n",)], "text string")
    got = {r.word: (r["count"], r.documents) for r in texts.word_document_frequency(rows).collect()}
    assert got == {"a": (3, 2), "b": (2, 1), "A,": (1, 1), "b​c": (1, 1)}


def test_comments_are_read_from_the_start(spark, scratch):
    rows = [(1, "x'''one\r\n two'''y''''''z'''open"), (2, "no comment here"), (3, None), (4, "''''a'''"), (5, "'''a\rb'''")]
    got = texts.store_file_comments(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/comments").collect()
    assert sorted(map(tuple, got)) == [(1, 1, "'''one two'''"), (1, 2, "''''''"), (2, 0, "no comment"), (3, 0, None),
                                       (4, 1, "''''a'''"), (5, 1, "'''a\rb'''")]


def test_a_night_belongs_to_the_day_it_began(spark):
    times = ["2024-03-05 22:00:00", "2024-03-06 02:30:00", "2024-03-06 05:59:59", "2024-03-06 06:00:00", "2024-03-06 21:59:59", "2024-03-01 00:00:00"]
    rows = spark.createDataFrame([(str(i), t, "member") for i, t in enumerate(times)] + [("1", times[1], "member")],
                                 "ride_id string, at string, member_casual string").withColumn("started_at", F.to_timestamp("at"))
    got = sorted((r.night, r.rides) for r in rides.night_ride_totals(rows).collect())
    assert got == [(dt.date(2024, 2, 29), 1), (dt.date(2024, 3, 5), 3)]


def test_bars_pass_over_days_without_a_price(spark):
    nan = float("nan")
    rows = [("2024-01-02", None, 5.0, 4.0, 7.0, 10), ("2024-01-02", nan, 6.0, nan, None, None), ("2024-01-03", 2.0, 1.0, 3.0, 8.0, 5),
            ("2024-01-03", 3.0, 1.0, 3.0, 8.0, 5), ("2024-01-09", 9.0, None, None, None, None), ("2024-02-01", None, None, None, nan, None)]
    frame = spark.createDataFrame([("T", *r) for r in rows], "Name string, day string, Open double, High double, Low double, Close double, Volume long")
    got = sorted(tuple(r)[1:] for r in markets.monthly_price_bars(frame.withColumn("Date", F.to_timestamp("day"))).collect())
    assert got == [(dt.date(2024, 1, 1), 3.0, 6.0, 3.0, 8.0, 15), (dt.date(2024, 2, 1), None, None, None, None, None)]


def _arrive(spark, folder, name, schema, rows):
    """One more file of made-up rows, given by some of their fields."""
    full = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_late_event_joins_two_visits_after_a_restart(spark, scratch):
    def event(day, hour, kind="view_basket"):
        return {"user": "u", "event": kind, "event_timestamp": f"2024-01-0{day}T{hour:02}:00:00.000Z"}

    def visits():
        found = jobs.run_stream_basket_sessions(spark, scratch, root=f"{scratch}/job").orderBy("visit_start").collect()
        return [(r.visit_start.day, r.visit_end.day, r.events, r.checkouts) for r in found]

    _arrive(spark, scratch, "basket_events", BASKET_EVENTS_SCHEMA, [event(1, 10), event(3, 10, "CHECKOUT"), event(5, 10), event(6, 11)])
    assert visits() == [(1, 1, 1, 0), (3, 3, 1, 1), (5, 5, 1, 0), (6, 6, 1, 0)]
    _arrive(spark, scratch, "basket_events", BASKET_EVENTS_SCHEMA, [event(2, 10)])
    assert visits() == [(1, 3, 3, 1), (5, 5, 1, 0), (6, 6, 1, 0)]


def test_pairs_are_found_whichever_side_comes_first(spark, scratch):
    def pairs():
        return sorted((r.pay_id, r.days, r.notice_status) for r in jobs.run_stream_match_notices(spark, scratch, root=f"{scratch}/job").collect())

    _arrive(spark, scratch, "payments", PAYMENTS_SCHEMA, [{"pay_id": 1, "created": "2024-02-01"}, {"pay_id": 3, "created": "soon"}])
    notice = [{"pay_id": " 1 ", "created": "2024-01-02T00:00:00.000Z", "status": "late "}, {"pay_id": "2", "created": "2024-03-02T23:59:59.999Z"},
              {"pay_id": "1", "created": "2024-01-01T23:59:59.000Z"}, {"pay_id": "1.0", "created": "2024-02-01T00:00:00.000Z"}]
    _arrive(spark, scratch, "payment_notices", PAYMENT_NOTICES_SCHEMA, notice)
    assert pairs() == [(1, -30, "LATE ")]
    _arrive(spark, scratch, "payments", PAYMENTS_SCHEMA, [{"pay_id": 2, "created": "2024-02-01"}])
    assert pairs() == [(1, -30, "LATE "), (2, 30, None)]


def test_many_small_files_make_one_batch(spark, scratch):
    ids = spark.range(0, 12, 1, 12)
    paid = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("pay_id", "created") else
            (F.col("id") if f.name == "pay_id" else F.lit("2024-02-01")).alias(f.name) for f in PAYMENTS_SCHEMA]
    notices = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("pay_id", "created") else
               (F.col("id").cast("string") if f.name == "pay_id" else F.lit("2024-02-03T00:00:00.000Z")).alias(f.name)
               for f in PAYMENT_NOTICES_SCHEMA]
    ids.select(paid).write.parquet(f"{scratch}/payments.parquet")
    ids.select(notices).write.parquet(f"{scratch}/payment_notices.parquet")
    found = jobs.run_stream_match_notices(spark, scratch, root=f"{scratch}/job").collect()
    assert sorted((r.pay_id, r.days) for r in found) == [(i, 2) for i in range(12)]
    assert [name for name in os.listdir(f"{scratch}/job/checkpoint/commits") if name.isdigit()] == ["0"]


def test_a_tab_beside_a_number_makes_it_no_score(spark, scratch):
    lines = [("AAA North 7.5\t",), ("AAA North 2.5",), ("AAA South 4\t",)]
    spark.createDataFrame(lines, "value string").write.parquet(f"{scratch}/lines")
    stream = core.file_stream(spark, f"{scratch}/lines", jobs.schema_of("value STRING"))
    core.run_complete(jobs.parsed_average_stream(stream), f"{scratch}/out", f"{scratch}/state")
    got = core.latest_complete(spark, f"{scratch}/out", jobs.schema_of("region STRING, avg_score DOUBLE")).collect()
    assert {r.region: r.avg_score for r in got} == {"North": 2.5, "South": None}
