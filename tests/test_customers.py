"""Customer jobs, linked records, team totals and day reloading: rows worked out by hand, SQL and brute force."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import graphs, tables
from quarry.plans import baskets, customers, flights, houses, invoices, staff
from quarry.session import job_dir, unique_name
from tests.oracle import assert_same_rows, duckdb_frame

LINES = ("InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double, "
         "CustomerID long, Country string")


def _lines(spark, rows):
    """Invoice lines from (invoice, code, quantity, date, price, customer)."""
    return spark.createDataFrame([(n, code, None, q, day and f"{day} 10:00:00", price, who, "x") for n, code, q, day, price, who in rows], LINES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (customers.run_customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (customers.run_products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (flights.run_airport_punctuality, flights.AIRPORT_PUNCTUALITY_SQL),
    (baskets.run_open_baskets, baskets.OPEN_BASKETS_SQL),
    (staff.run_manager_team_totals, staff.MANAGER_TEAM_TOTALS_SQL),
    (invoices.run_reload_invoice_days, invoices.RELOAD_INVOICE_DAYS_SQL),
])
def test_against_sql(spark, data_root, scale, fn, sql):
    assert_same_rows(fn(spark, f"{data_root}/{scale}"), duckdb_frame(f"{data_root}/{scale}", sql), rel=0)


def test_retention_by_hand(spark):
    rows = _lines(spark, [("1", "a", 1, "2024-01-31", 1.0, 1), ("2", "a", 1, "2024-03-01", 1.0, 1), ("3", "a", 1, "2024-03-02", 1.0, 1),
                          ("4", "a", 1, "2024-01-05", 1.0, 2), ("C5", "a", 1, "2023-01-05", 1.0, 2), ("6", "a", 1, None, 1.0, 2),
                          ("7", "a", 1, "2024-03-09", 1.0, 3), ("8", "a", 1, "2024-03-09", 1.0, None)])
    got = sorted(map(tuple, customers.customer_retention(rows).collect()))
    assert got == [(dt.date(2024, 1, 1), 0, 2, 2, 100.0), (dt.date(2024, 1, 1), 2, 2, 1, 50.0), (dt.date(2024, 3, 1), 0, 1, 1, 100.0)]


def test_pairs_by_hand(spark):
    rows = _lines(spark, [("1", "a", 1, None, 1.0, 1), ("1", "A", 1, None, 1.0, 1), ("1", "b", 1, None, 1.0, 1), ("2", "B", 1, None, 1.0, 1),
                          ("3", "a", 1, None, 1.0, 1), ("3", "b", 1, None, 1.0, 1), ("3", "c", 1, None, 1.0, 1), ("4", "d", 1, None, 1.0, 1),
                          ("C5", "a", 1, None, 1.0, 1), ("C5", "d", 1, None, 1.0, 1)])
    got = [tuple(r) for r in customers.products_bought_together(rows, per_mille=500).collect()]
    assert got == [("A", "B", 2, 1.0, 2 / 3, 1.0 / 0.75)]
    assert customers.products_bought_together(rows.limit(0)).count() == 0


def test_behaviour_by_hand_and_equal_customers_share_a_segment(spark):
    rows = _lines(spark, [("1", "a", 2, "2024-01-01", 1.5, 1), ("1", "a", 2, "2024-01-01", 1.5, 1), ("2", "a", None, "2024-01-04", 1.5, 1),
                          ("3", "a", 1, "2024-01-14", 0.1, 2), ("C4", "a", -1, "2024-02-14", 0.1, 2)])
    assert sorted(map(tuple, customers.customer_behaviour(rows).collect())) == [(1, 10, 2, 6.0), (2, 0, 1, 0.1)]
    twins = _lines(spark, [(f"{i}", "a", 1 + i % 3, "2024-01-01", 1.0, i) for i in range(60)])
    found = customers.customer_segments(twins).collect()
    assert len(found) == 60 and len({(r.spend, r.segment) for r in found}) == 3 == len({r.segment for r in found})
    assert customers.customer_segments(rows.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_segments_halve_the_distances_at_least(spark, data_root, scale):
    found = customers.run_customer_segments(spark, f"{data_root}/{scale}").toPandas()
    values = found[customers.BEHAVIOUR].astype(float)
    scaled = (values - values.mean()) / values.std(ddof=0)
    inside = sum(((g - g.mean()) ** 2).to_numpy().sum() for _, g in scaled.groupby(found.segment))
    assert set(found.segment) == set(range(5)) and inside <= (scaled ** 2).to_numpy().sum() / 2


def test_people_by_hand(spark):
    """Made-up people: 1 and 2 share a phone, 2 and 3 an e-mail through a record without id; 4 and 5 nothing usable."""
    rows = spark.createDataFrame([
        (1, "a@x", "+52 (55) 1234-5678"), (2, "b@x", "55 12 34 56 78"), (None, " B@X ", "99 9999 9999"), (3, None, "9999999999"),
        (4, "  ", "12345"), (5, "", "12345"), (4, "", None), (None, "lonely@x", None), (None, None, None)],
        "user_id long, email string, cel string")
    got = {r.user_id: (r.person_id, r.records) for r in houses.resident_identities(rows).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (4, 2), 5: (5, 1)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_people_equal_a_search_over_all_records(spark, data_root, scale):
    rows = spark.read.parquet(f"{data_root}/{scale}/residents.parquet").collect()
    owner: dict = {}

    def top(key):
        while owner.setdefault(key, key) != key:
            key = owner[key]
        return key

    keys = []
    for r in rows:
        digits = "".join(c for c in r.cel or "" if c in "0123456789")
        mail = (r.email or "").strip(" ").lower()
        mine = [k for k in (r.user_id, mail or None, ("tel", digits[-10:]) if len(digits) >= 10 else None) if k is not None]
        keys.append(mine)
        for other in mine[1:]:
            owner[top(other)] = top(mine[0])
    counts = collections.Counter(top(k[0]) for k in keys if k)
    ids = {r.user_id for r in rows if r.user_id is not None}
    smallest: dict = {}
    for i in sorted(ids):
        smallest.setdefault(top(i), i)
    got = {r.user_id: (r.person_id, r.records) for r in houses.run_resident_identities(spark, f"{data_root}/{scale}").collect()}
    assert got == {i: (smallest[top(i)], counts[top(i)]) for i in ids}


def test_subtree_totals_on_chains_and_cycles(spark):
    """A long chain, a wide node, a node that is its own parent, and a cycle of three with chains below it."""
    rng = random.Random(3)
    parent = {i: i - 1 for i in range(2, 40)} | {1: None} | {i: 5 for i in range(100, 130)} | {200: 200, 201: 200}
    parent |= {300: 301, 301: 302, 302: 300, 303: 300, 400: 999} | {i: i - 1 for i in range(304, 320)}
    value = {i: rng.randint(-9, 9) if i % 7 else None for i in parent}
    below = collections.defaultdict(set)
    for i in parent:
        at, seen = parent[i], set()
        while at in parent and at not in seen:
            seen.add(at)
            at = parent[at]
        for above in seen - {i}:
            below[above].add(i)
    rows = spark.createDataFrame([(i, p, value[i]) for i, p in parent.items()] + [(None, 5, 1)], "id long, up long, v long").repartition(5)
    got = {r.id: (r.n, r.v) for r in graphs.subtree_totals(rows, "id", "up", {"n": F.lit(1), "v": F.col("v")}).collect()}
    assert got == {i: (len(below[i]), sum(value[j] or 0 for j in below[i])) for i in parent}


def test_open_basket_by_hand(spark):
    at = "2024-01-01T00:00:0{}.000Z".format
    events = [("add_to_basket", at(1), "u", [1, 1, None, 2]), ("ADD_TO_BASKET", at(5), "u", [1, 3]), ("add_to_basket", at(5), "u", [1]),
              ("add_to_basket", at(5), "u", [1]), ("Checkout", at(3), "u", None), ("remove_from_basket", at(4), "u", [3]),
              ("add_to_basket", "soon", "u", [9]), ("add_to_basket", at(3), "u", [7]), ("view_basket", at(6), "v", [1])]
    rows = spark.createDataFrame([(*e, ["x"]) for e in events],
                                 "event string, event_timestamp string, user string, fruit_id array<long>, fruit_name array<string>")
    got = baskets.open_baskets(rows).select("user", "fruit_id", "quantity", F.date_format("last_added", "s").alias("s")).collect()
    assert [tuple(r) for r in got] == [("u", 1, 2, "5")]


def test_change_needs_the_year_before(spark):
    rows = [(dt.date(y, 1, 2), "AAA", d) for y, d in [(2020, 1.0), (2020, 0.0), (2021, 5.0), (2023, None), (2023, float("nan"))]]
    got = flights.airport_punctuality(spark.createDataFrame(rows, "flight_date date, origin string, departure_delay double"))
    assert sorted((r.year, r.delayed_pct, r.change_pct) for r in got.collect()) == [(2020, 50.0, None), (2021, 100.0, 50.0), (2023, 0.0, None)]


def test_reloading_replaces_delivered_days_and_leaves_no_work_table(spark):
    name = unique_name("by_day")
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2)), (2, dt.date(2024, 1, 2))], "v int, invoicedate date")
    tables.create_table(spark, name, rows.schema, job_dir(spark, name), partition_by=["invoicedate"])
    before = {t.name for t in spark.catalog.listTables()}
    for delivery in (rows, rows.where("v = 2"), rows.where("v = 2").limit(1), rows.where("v = 2").limit(1)):
        invoices.reload_days(delivery, name)
    assert sorted(r.v for r in spark.table(name).collect()) == [1, 2]
    broken = rows.withColumn("v", F.when(F.col("v") == 2, F.raise_error(F.lit("no"))).otherwise(0).cast("int"))
    with pytest.raises(Exception):
        invoices.reload_days(broken, name)
    assert spark.table(name).count() == 2 and {t.name for t in spark.catalog.listTables()} == before
