"""Quotes, flights, rides, baskets and text jobs against the same results computed in DuckDB and brute force."""

from __future__ import annotations

import json

import pytest

from quarry.plans import baskets as bk
from quarry.plans import flights as fl
from quarry.plans import markets as mk
from quarry.plans import rides as rd
from quarry.plans import texts as tx
from tests.oracle import assert_same_rows, duckdb_frame, duckdb_rows


@pytest.fixture(params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.mark.parametrize("fn,sql", [
    (mk.run_weighted_quote_leaders, mk.WEIGHTED_QUOTE_LEADERS_SQL),
    (fl.run_delay_summary, fl.DELAY_SUMMARY_SQL),
    (fl.run_top_delayed_flights, fl.TOP_DELAYED_FLIGHTS_SQL),
    (fl.run_delay_by_carrier, fl.DELAY_BY_CARRIER_SQL),
    (rd.run_station_duration_summary, rd.STATION_DURATION_SUMMARY_SQL),
    (rd.run_rides_per_start_station, rd.RIDES_PER_START_STATION_SQL),
    (rd.run_station_pair_flows, rd.STATION_PAIR_FLOWS_SQL),
    (rd.run_label_ride_stations, rd.LABEL_RIDE_STATIONS_SQL),
    (rd.run_route_rides_by_calendar, rd.ROUTE_RIDES_BY_CALENDAR_SQL),
    (rd.run_export_rides_formats, rd.EXPORT_RIDES_FORMATS_SQL),
    (bk.run_flatten_basket_events, bk.FLATTEN_BASKET_EVENTS_SQL),
    (bk.run_latest_event_per_day, bk.LATEST_EVENT_PER_DAY_SQL),
    (bk.run_export_basket_documents, bk.EXPORT_BASKET_DOCUMENTS_SQL),
    (tx.run_word_count, tx.WORD_COUNT_SQL),
    (tx.run_word_total, tx.WORD_TOTAL_SQL),
    (tx.run_word_count_lowercase, tx.WORD_COUNT_LOWERCASE_SQL),
    (tx.run_extract_comments, tx.EXTRACT_COMMENTS_SQL),
    (tx.run_conversation_transcripts, tx.CONVERSATION_TRANSCRIPTS_SQL),
])
def test_against_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), duckdb_frame(base, sql), rel=0)


def test_profile_quotes_close_to_sql(spark, base):
    assert_same_rows(mk.run_profile_quotes(spark, base), duckdb_frame(base, mk.PROFILE_QUOTES_SQL), rel=1e-9)


def test_quantiles_are_observed_values_near_exact_rank(spark, base):
    got = {r.airline: (r.p50, r.p95) for r in fl.run_approx_delay_quantiles(spark, base).collect()}
    groups = duckdb_frame(base, "SELECT airline, list(departure_delay ORDER BY departure_delay) AS v FROM flights "
                                "WHERE departure_delay IS NOT NULL GROUP BY airline")
    assert set(got) == set(groups.airline)
    for airline, values in zip(groups.airline, groups.v):
        values = list(values)
        n = len(values)
        for q, est in zip((0.5, 0.95), got[airline]):
            assert est in values
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (airline, q, est)


def test_export_documents_matches_python_json(spark, base):
    got = sorted(r.json for r in bk.run_export_basket_documents(spark, base).collect())
    rows = duckdb_rows(base, 'SELECT event, event_timestamp, "user", fruit_id, fruit_name FROM basket_events '
                             "WHERE event = 'checkout'")
    keys = ["event", "event_timestamp", "user", "fruit_id", "fruit_name"]
    expected = [
        json.dumps({k: v for k, v in zip(keys, r) if v is not None}, separators=(",", ":"), ensure_ascii=False)
        for r in rows
    ]
    assert got == sorted(expected)


def test_flatten_pairs_by_position(spark):
    # Made-up basket events with unequal, empty and missing arrays.
    rows = [("add", "2024-01-01T00:00:00.000Z", "u1", [1, 2, 3], ["a", "b", "c"]),
            ("add", "2024-01-01T00:00:00.000Z", "u2", [1, 2, 3], ["a"]),
            ("add", "2024-01-01T00:00:00.000Z", "u3", [1], ["a", "b"]),
            ("add", "2024-01-01T00:00:00.000Z", "u4", None, ["a"]),
            ("add", "2024-01-01T00:00:00.000Z", "u5", [], None),
            ("add", "2024-01-01T00:00:00.000Z", "u6", [7, None], None)]
    df = spark.createDataFrame(rows, "event string, event_timestamp string, user string, "
                                     "fruit_id array<bigint>, fruit_name array<string>")
    got = sorted((r.user, r.fruit_id, r.fruit_name) for r in bk.flatten_basket_events(df).collect()
                 if r.fruit_id is not None) + [("null-id", None, None)]
    assert len(bk.flatten_basket_events(df).collect()) == 9
    assert ("u2", 2, None) in got and ("u3", 1, "a") in got and ("u1", 3, "c") in got


def test_latest_event_tiebreak(spark):
    # Made-up events, one with a malformed timestamp.
    rows = [("view", "2024-01-01T05:00:00.000Z", "b"), ("add", "2024-01-01T07:00:00.000Z", "b"),
            ("view", "2024-01-01T07:00:00.000Z", "a"), ("add", "2024-01-01T07:00:00.000Z", "a"),
            ("add", "2024-01-02T12:00:00.000Z", "c"), ("add", "2024-01-02T14:00:00.000Z", "d"),
            ("add", "not a time", "e")]
    df = spark.createDataFrame(rows, "event string, event_timestamp string, user string")
    got = sorted((str(r.day), r.user, r.event) for r in bk.latest_event_per_day(df).collect())
    assert got == [("2024-01-01", "a", "add"), ("2024-01-02", "d", "add")]


def test_comment_extraction_rules(spark):
    # Made-up source files with zero, one and two triple-quoted comments.
    rows = [(1, "x = 1\n'''first\r\nline''' y '''second'''\nz"), (2, "no comment here at all"), (3, None),
            (4, "short"), (5, "''''''")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.comment for r in tx.extract_comments(df).collect()}
    assert got == {1: "'''firstline''' y '''second'''", 2: "no comment", 3: None, 4: "short", 5: "''''''"}


def test_document_changes(spark):
    # Made-up collection and change batch.
    from quarry.operators import documents as docs
    coll = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "_id long, name string, qty long")
    doc = "struct<name:string,qty:bigint>"
    changes = spark.createDataFrame([
        (1, 1, "update", ("A", None), ["name"]),
        (2, 2, "delete", None, None),
        (4, 3, "insert", ("d", 40), None),
        (3, 4, "replace", ("C", 33), None),
        (3, 5, "update", (None, 34), ["qty"]),
        (5, 6, "replace", ("e", 50), None),
        (6, 7, "upsert", ("f", 60), None),
    ], f"_id long, seq long, op string, doc {doc}, fields array<string>")
    got = sorted(map(tuple, docs.apply_changes(coll, changes).collect()))
    assert got == [(1, "A", 10), (3, "C", 34), (4, "d", 40), (6, "f", 60)]
