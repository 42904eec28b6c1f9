"""Sales tables, returns, forecasts, log errors, fleet size, statements, keywords and live baskets: SQL, and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from quarry.functions.core import exact_mean, exact_total, wall_clock, weekday_in_zone
from quarry.plans import houses, logs, rides, sales, texts
from quarry.sources.tables import BASKET_EVENTS_SCHEMA, HOUSE_CREDENTIALS_SCHEMA, INVOICES_SCHEMA, PAYMENTS_SCHEMA, read_table
from quarry.streaming import jobs
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (sales.run_build_sales_tables, sales.BUILD_SALES_TABLES_SQL),
    (sales.run_returned_purchases, sales.RETURNED_PURCHASES_SQL),
    (logs.run_recurring_log_errors, logs.RECURRING_LOG_ERRORS_SQL),
    (rides.run_bikes_in_use, rides.BIKES_IN_USE_SQL),
    (houses.run_house_statements, houses.HOUSE_STATEMENTS_SQL),
    (texts.run_document_keywords, texts.DOCUMENT_KEYWORDS_SQL),
    (jobs.run_stream_open_baskets, jobs.STREAM_OPEN_BASKETS_SQL),
])
def test_against_sql(spark, data_root, scale, fn, sql):
    assert_same_rows(fn(spark, f"{data_root}/{scale}"), duckdb_frame(f"{data_root}/{scale}", sql), rel=0)


def _rows(spark, schema, rows):
    """Made-up rows, given by some of their fields."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def _line(no, code, day, quantity=1, customer=1, **more):
    return {"InvoiceNo": no, "StockCode": code, "InvoiceDate": day and f"{day} 10:00:00", "Quantity": quantity, "CustomerID": customer, **more}


def test_products_and_customers_get_their_usual_text(spark, scratch):
    texts_of_a = [" mug ", "MUG", "Cup", "cup", "?", "?", "?", None, "null"]
    lines = [_line("1", "a", "2024-01-01", Description=t, Country="fr") for t in texts_of_a]
    lines += [_line("2", "A", None, customer=None, Description="NULL", Country="xx"), _line("3", "b", "2024-01-01", Description="", customer=2, Country="?")]
    got = sales.build_sales_tables(_rows(spark, INVOICES_SCHEMA, lines), scratch).groupBy(
        "invoice_no", "invoice_time", "product", "description", "customer_id", "customer_country").count().orderBy("invoice_no").collect()
    assert [tuple(r) for r in got] == [("1", dt.datetime(2024, 1, 1, 10), "A", "CUP", 1, "FR", 9), ("2", None, "A", "CUP", None, None, 1),
                                       ("3", dt.datetime(2024, 1, 1, 10), "B", None, 2, None, 1)]


def test_a_line_without_its_product_is_refused(spark):
    lines = spark.createDataFrame([("A", 1)], "product string, customer_id long")
    products = spark.createDataFrame([("B", None)], "product string, description string")
    with pytest.raises(ValueError, match="product A"):
        sales.sales_report(lines, products, spark.createDataFrame([(1, "FR")], "customer_id long, customer_country string"))


def test_a_return_finds_the_last_earlier_purchase(spark):
    lines = [_line("10", "x", "2024-01-05", 4), _line("11", "X", "2024-01-20", 2), _line("11", "x", "2024-01-20", 3), _line("12", "x", "2024-01-20", 9),
             _line("13", "x", "2024-03-02", 8), _line("C1", "x", "2024-03-02", -5), _line("C2", "x", "2024-01-20", -1), _line("C3", "x", "2024-01-05"),
             _line("C4", "x", None, -1), _line("14", "x", "2024-02-01", 7, customer=2), _line("C5", "y", "2024-03-02", None)]
    got = sales.returned_purchases(_rows(spark, INVOICES_SCHEMA, lines)).orderBy("cancellation_no").collect()
    assert [tuple(r)[1:] for r in got] == [("C1", "X", "12", 42, 5, 9), ("C2", "X", "10", 15, 1, 4), ("C3", "X", None, None, -1, None),
                                           ("C5", "Y", None, None, 0, None)]


def test_returns_without_a_product_and_repeated_lines(spark):
    lines = [_line("1", None, "2024-01-31", 3), _line("2", None, "2024-02-01", 4), _line("C3", None, "2024-02-10", -2), _line("C4", None, "2024-03-10", -1),
             _line("5", "x", "2024-01-01", 2), _line("5", "X", "2024-01-01", 2), _line("C6", "x", "2024-04-01", -1), _line("C6", "x", "2024-04-01", -1),
             _line("7", "x", "2024-02-01", customer=None), _line("C8", "x", "2024-02-02", customer=None), _line(None, "x", "2024-02-03"), _line("", "y", "2024-02-03")]
    table = _rows(spark, INVOICES_SCHEMA, lines)
    got = sales.returned_purchases(table).orderBy("cancellation_no").collect()
    # A missing product is looked for within its own month only.
    assert [tuple(r)[1:] for r in got] == [("C3", None, "2", 9, 2, 4), ("C4", None, None, None, 1, None), ("C6", "X", "5", 91, 2, 4)]
    assert sales.returned_purchases(table.where("InvoiceNo NOT LIKE 'C%'")).count() == 0


def test_only_products_that_were_returned_are_followed(spark, data_root):
    found = sales.run_returned_purchases(spark, f"{data_root}/sf0.001")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Purchases, returns and invoice times are read once each.
    assert "LeftSemi" in plan and plan.count("FileScan parquet") == 3


def test_forecasts_use_earlier_months_only(spark):
    lines = [_line("1", "a", "2023-11-10", 10), _line("2", "a", "2024-01-10", 4), _line("C3", "a", "2024-01-10", -4), _line("4", "b", "2024-01-31", 6)]
    got = sales.product_sales_forecast(_rows(spark, INVOICES_SCHEMA, lines), fade=0.5).orderBy("product", "month").collect()
    expected = [("2023-12-01", "A", 10.0, 0), ("2024-01-01", "A", 5 / 1.5, 4), ("2024-02-01", "A", 6.5 / 1.75, None), ("2024-02-01", "B", 6 / 1.75, None)]
    assert [(str(r.month), r["product"], r.units) for r in got] == [(m, p, u) for m, p, _, u in expected]
    assert all(math.isclose(r.forecast, e[2]) for r, e in zip(got, expected))


def test_forecasts_beat_repeating_the_last_month(spark, data_root):
    invoices = read_table(spark, f"{data_root}/sf0.01", "invoices")
    forecast = sales.product_sales_forecast(invoices)
    bought = invoices.where("InvoiceNo NOT LIKE 'C%'").groupBy(
        F.upper("StockCode").alias("product"), F.add_months(F.trunc(F.to_date(F.substring("InvoiceDate", 1, 10)), "month"), 1).alias("month")).agg(
        F.sum("Quantity").alias("repeated"))
    judged = forecast.where("units IS NOT NULL").join(bought, ["product", "month"], "left")
    ours, naive = judged.agg(F.sum(F.pow(F.col("forecast") - F.col("units"), 2)),
                             F.sum(F.pow(F.coalesce("repeated", F.lit(0)) - F.col("units"), 2))).first()
    assert ours < naive


def test_errors_are_grouped_without_their_numbers(spark):
    # Log lines made up for the test.
    lines = ["2024-01-01T10:59:59.999Z ERROR pay no reply from 10.0.0.1", "2024-01-01T11:00:00.000Z error pay no reply from 7.22.0.1",
             "2024-01-01T11:30:00.000Z Error pay no reply from 7.22.0.1", "2024-01-01T09:00:00.000Z ERROR pay  5",
             "2024-01-01T09:00:00.000Z [ERROR] pay x", "2024-01-01T09:00:00.000Z  ERROR pay x", "2024-13-01T09:00:00.000Z ERROR pay x",
             "2024-01-01T09:00:00.000Z ERROR pay ", "2024-01-01T09:00:00.000Z ERROR p y x", "2024-01-01T09:00:00Z ERROR pay x", "ERROR", ""]
    rows = spark.createDataFrame([(f"f{i % 2}", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    got = logs.recurring_log_errors(rows).orderBy("errors").collect()
    at = [dt.datetime(2024, 1, 1, h, m, s, us) for h, m, s, us in ((9, 0, 0, 0), (10, 59, 59, 999000), (11, 30, 0, 0), (11, 0, 0, 0))]
    assert [tuple(r) for r in got] == [("pay", " #", 1, 1, at[0], at[0], at[0], 1), ("pay", "no reply from #.#.#.#", 3, 2, at[1], at[2], at[3], 2)]


def test_a_bike_returned_at_midnight_is_not_out_on_the_new_day(spark):
    trips = [("a", "2024-01-01 22:00:00", "2024-01-02 00:00:00"), ("b", "2024-01-01 23:00:00", "2024-01-04 01:00:00"),
             ("b", "2024-01-01 23:00:00", "2024-01-04 01:00:00"), ("c", "2024-01-04 01:00:00", "2024-01-04 02:00:00"),
             ("d", "2024-01-05 01:00:00", "2024-01-05 01:00:00"), ("e", "2024-01-05 01:00:00", None), ("f", "2024-01-07 05:00:00", "2024-01-07 06:00:00")]
    frame = spark.createDataFrame(trips, "ride_id string, s string, e string").select(
        "ride_id", F.to_timestamp("s").alias("started_at"), F.to_timestamp("e").alias("ended_at"))
    got = [(r.day.day, r.peak_rides, r.peak_at.day, r.peak_at.hour) for r in rides.bikes_in_use(frame).orderBy("day").collect()]
    assert got == [(1, 2, 1, 23), (2, 1, 2, 0), (3, 1, 3, 0), (4, 1, 4, 0), (7, 1, 7, 5)]
    assert rides.bikes_in_use(frame.limit(0)).count() == 0


def test_statement_of_a_house(spark):
    due = _rows(spark, HOUSE_CREDENTIALS_SCHEMA, [{"house_id": "h1", "year": 2024, "m01": 1, "m03": 1}, {"house_id": "H1", "year": 2024, "m04": 1},
                                                  {"house_id": "H2", "year": 2024, "m01": 0}, {"house_id": "H1", "m09": 1}])
    paid = {"house_id": "H1", "year": 2024, "status": "Paid"}
    payments = _rows(spark, PAYMENTS_SCHEMA, [
        {**paid, "pay_id": 1, "m01": 1, "amount": float("nan")}, {**paid, "pay_id": 1, "m02": 1, "amount": 0.12345678}, {**paid, "pay_id": 2, "m02": 1, "amount": 1.0},
        {**paid, "pay_id": None, "m03": 1, "amount": 9.0}, {**paid, "pay_id": 3, "m03": 1, "status": "failed"}, {**paid, "pay_id": 4, "house_id": "h3"}])
    got = houses.house_statements(due, payments).orderBy("house_id").collect()
    assert [tuple(r) for r in got] == [("H1", 2024, 3, [3, 4], [2], 2, 1.12345678), ("H3", 2024, 0, [], [], 1, None)]


def test_keywords_are_frequent_here_and_rare_elsewhere(spark):
    rows = [(1, "Été été l'eau x1x"), (2, "L eau"), (3, "l 42"), (4, None), (5, "")]
    got = texts.document_keywords(spark.createDataFrame(rows, "doc_id long, text string"), keep=2).orderBy("doc_id", "rank").collect()
    # Four documents have a text: x and été stand in one of them, eau in two, l in three.
    assert [tuple(r) for r in got] == [(1, 1, "x", 2, 2.772589), (1, 2, "été", 2, 2.772589), (2, 1, "eau", 1, 0.693147),
                                       (2, 2, "l", 1, 0.287682), (3, 1, "l", 1, 0.287682)]


def test_rare_words_and_repeated_ids_keep_their_keywords(spark, monkeypatch):
    rows = [(1, "a b b c"), (1, "c c d"), (None, "a e"), (None, "e"), (2, "a d Σ ΑΣ ας"), (3, "a"), (4, "... 7")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {}
    for common in (1, 3, 10_000):  # no word, some words and all words are common
        monkeypatch.setattr(texts, "COMMON", common)
        found[common] = sorted((r.doc_id or 0, r.rank, r.word, r["count"], r.score) for r in texts.document_keywords(table).collect())
    assert found[1] == found[3] == found[10_000]
    score = [round(count * math.log(7 / holders), 6) for count, holders in ((3, 1), (2, 1), (1, 2), (1, 4))]
    assert found[1][:6] == [(0, 1, "e", 2, score[1]), (0, 2, "a", 1, score[3]), (1, 1, "c", 3, score[0]), (1, 2, "b", 2, score[1]),
                            (1, 3, "d", 1, score[2]), (1, 4, "a", 1, score[3])]


def test_keywords_are_counted_where_the_text_lies(spark):
    """Only whole texts are dealt out by document, never a row for each of their words."""
    table = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string")
    plan = texts.document_keywords(table)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(doc_id" in plan and not re.search(r"hashpartitioning\(doc_id#\d+L?, \S*word", plan)


def test_a_late_checkout_empties_the_basket_after_a_restart(spark, scratch):
    def event(kind, hour, fruits, name="apple"):
        return {"user": "u", "event": kind, "event_timestamp": f"2024-01-01T{hour:02}:00:00.000Z", "fruit_id": fruits, "fruit_name": [name]}

    def basket_after(*events):
        _rows(spark, BASKET_EVENTS_SCHEMA, events).coalesce(1).write.mode("append").parquet(f"{scratch}/basket_events.parquet")
        found = jobs.run_stream_open_baskets(spark, scratch, root=f"{scratch}/job").orderBy("fruit_id").collect()
        return [(r.fruit_id, r.quantity, r.last_added.hour) for r in found]

    first = event("ADD_to_basket", 10, [1, 1, None, 2**60 + 1])
    assert basket_after(first, event("remove_from_basket", 9, [1]), event("view_basket", 11, [5])) == [(1, 1, 10), (2**60 + 1, 1, 10)]
    assert basket_after(first, event("add_to_basket", 12, [3])) == [(1, 1, 10), (3, 1, 12), (2**60 + 1, 1, 10)]
    assert basket_after(event("checkout", 10, None)) == [(3, 1, 12)]
    assert basket_after(first, event("remove_from_basket", 13, [3])) == []


def test_odd_basket_events_and_what_is_handed_to_python(spark, scratch):
    at = "2024-01-01T10:00:00.000Z"
    events = [(None, "add_to_basket", at, [7, None, 7]), (None, "add_to_basket", at, [7, None, 7]), ("", "add_to_basket", at, [-1]),
              ('\u00e9 "x"\n', "ADD_TO_BASKET", at, [2**63 - 1]), ("u", "add_to_basket", "yesterday", [1]), ("u", None, at, [1]),
              ("u", "add_to_basket", at, None), ("u", "checkout", at, []), ("v", "remove_from_basket", at, [1])]
    rows = [dict(zip(("user", "event", "event_timestamp", "fruit_id"), e)) for e in events]
    _rows(spark, BASKET_EVENTS_SCHEMA, rows).write.parquet(f"{scratch}/basket_events.parquet")
    found = jobs.run_stream_open_baskets(spark, scratch, root=f"{scratch}/job").collect()
    assert {(r.user, r.fruit_id, r.quantity) for r in found} == {(None, 7, 2), ("", -1, 1), ('\u00e9 "x"\n', 2**63 - 1, 1)}
    # Every column costs a conversion per user, so an event is one text beside its user.
    stream = spark.readStream.schema(BASKET_EVENTS_SCHEMA).parquet(f"{scratch}/basket_events.parquet")
    step = jobs.open_baskets_stream(stream)._jdf.queryExecution().analyzed()
    while "WithState" not in step.nodeName():
        step = step.children().head()
    assert step.children().head().output().size() == 2


def test_sums_keep_eight_decimals(spark):
    got = spark.createDataFrame([(0.00000001,), (0.00000003,)], "x double").agg(exact_total("x"), exact_mean("x")).first()
    assert got[0] == pytest.approx(4e-8, rel=1e-9) and got[1] == pytest.approx(2e-8, rel=1e-9)


def test_the_hour_that_comes_twice_is_read_right(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2024-11-03: clocks in New York go back from 2:00 to 1:00 at 06:00 UTC.
        at = spark.createDataFrame([(1730611800,), (1730615400,), (-1,)], "s long").select(F.timestamp_seconds("s").alias("at"))
        got = at.select(wall_clock("at").cast("string"), wall_clock("at", "Asia/Tokyo").cast("string"), weekday_in_zone("at", "UTC")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [("2024-11-03 05:30:00", "2024-11-03 14:30:00", 6), ("2024-11-03 06:30:00", "2024-11-03 15:30:00", 6),
                                       ("1969-12-31 23:59:59", "1970-01-01 08:59:59", 2)]
