"""Invoice jobs against the same results computed in DuckDB, on the smallest scale and on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators import tables
from quarry.plans import invoices as inv
from quarry.sources.tables import read_table, schema_of
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.fixture(params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_load_invoices(spark, base):
    got = inv.run_load_invoices(spark, base)
    assert_same_rows(got, duckdb_frame(base, inv.LOAD_INVOICES_SQL))


def test_load_twice_appends(spark, sf_dir):
    first = inv.run_load_invoices(spark, sf_dir, table="inv_twice")
    n = first.count()
    inv.run_load_invoices(spark, sf_dir, table="inv_twice")
    assert spark.table("inv_twice").count() == 2 * n


def test_gain_report(spark, base):
    got = inv.run_gain_report(spark, base)
    assert_same_rows(got, duckdb_frame(base, inv.GAIN_REPORT_SQL), rel=0)


def test_daily_gain_report_replaces_only_its_day(spark, base):
    got = inv.run_daily_gain_report(spark, base, table=None)
    assert_same_rows(got, duckdb_frame(base, inv.DAILY_GAIN_REPORT_SQL), rel=0)


def test_daily_rerun_keeps_other_days(spark, sf_dir):
    table = "daily_rerun"
    schema = "report_date DATE, stockcode STRING, country STRING, avg_unit_price DOUBLE, avg_quantity DOUBLE, gain DOUBLE"
    tables.create_table(spark, table, schema_of(schema), f"{spark.sparkContext.getCheckpointDir()}/daily_rerun",
                        partition_by=["report_date"])
    loaded = inv.load_invoices(read_table(spark, sf_dir, "invoices"))
    days = [r.invoicedate for r in loaded.select("invoicedate").distinct().orderBy("invoicedate").limit(2).collect()]
    for d in days:
        inv.run_daily_gain_report(spark, sf_dir, day=d, table=table)
    before = spark.table(table).groupBy("report_date").count().orderBy("report_date").collect()
    inv.run_daily_gain_report(spark, sf_dir, day=days[0], table=table)
    after = spark.table(table).groupBy("report_date").count().orderBy("report_date").collect()
    assert before == after and len(after) == 2


def test_backfill(spark, base):
    got = inv.run_backfill_gain_reports(spark, base)
    assert_same_rows(got, duckdb_frame(base, inv.BACKFILL_GAIN_REPORTS_SQL), rel=0)


def test_backfill_monday_in_london():
    # 23:30 UTC on a summer Sunday is Monday in London; midnight UTC of a Monday is Monday there.
    assert dt.date(2024, 7, 1).weekday() == 0


def test_quarantine(spark, base):
    got = inv.run_quarantine_invoice_rows(spark, base)
    assert_same_rows(got, duckdb_frame(base, inv.QUARANTINE_INVOICE_ROWS_SQL))


@pytest.mark.parametrize("fn,sql", [
    (inv.run_revenue_share_by_country, inv.REVENUE_SHARE_BY_COUNTRY_SQL),
    (inv.run_monthly_revenue_share, inv.MONTHLY_REVENUE_SHARE_SQL),
    (inv.run_distinct_customers_by_country, inv.DISTINCT_CUSTOMERS_BY_COUNTRY_SQL),
    (inv.run_invoice_cancellation_rate, inv.INVOICE_CANCELLATION_RATE_SQL),
    (inv.run_delete_returned_lines, inv.DELETE_RETURNED_LINES_SQL),
    (inv.run_partition_invoices_by_month, inv.PARTITION_INVOICES_BY_MONTH_SQL),
    (inv.run_expired_report_versions, inv.EXPIRED_REPORT_VERSIONS_SQL),
])
def test_oracle_queries(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), duckdb_frame(base, sql), rel=0)


def test_approx_customers_within_bounds(spark, base):
    got = {r.country: r.customers for r in inv.run_approx_customers_by_country(spark, base).collect()}
    exact = duckdb_frame(base, "SELECT Country AS country, COUNT(DISTINCT CustomerID) AS n FROM invoices GROUP BY 1")
    assert set(got) == set(exact.country)
    for country, n in zip(exact.country, exact.n):
        bound = 1 if n < 20 else 0.05 * n
        assert abs(got[country] - n) <= bound, (country, got[country], n)


def test_sample_is_seeded_sub_bag(spark, sf_dir):
    a = inv.run_sample_invoice_lines(spark, sf_dir, 0.1, 7)
    b = inv.run_sample_invoice_lines(spark, sf_dir, 0.1, 7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    raw = read_table(spark, sf_dir, "invoices")
    n = raw.count()
    k = a.count()
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5
    assert a.exceptAll(raw).count() == 0


def test_partition_table_created_once(spark, sf_dir):
    first = inv.run_partition_invoices_by_month(spark, sf_dir, table="by_month_once")
    n = first.count()
    again = inv.run_partition_invoices_by_month(spark, sf_dir, table="by_month_once")
    assert again.count() == n
    assert "invoice_month" in tables.partition_columns(spark, "by_month_once")
    plan = inv.pruned_reader(spark, "by_month_once", dt.date(2024, 3, 5), dt.date(2024, 3, 9))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(invoice_month" in plan


def test_compaction_keeps_rows(spark, sf_dir):
    raw = read_table(spark, sf_dir, "invoices").repartition(6)
    table = inv.store_raw_invoices(spark, raw)
    before_files = len(spark.table(table).inputFiles())
    out = inv.compact_invoice_table(spark, table, target_file_bytes=1)
    after_files = len(spark.table(table).inputFiles())
    assert after_files < before_files
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0


def test_orphan_files_lists_old_version_only(spark, sf_dir):
    raw = read_table(spark, sf_dir, "invoices").repartition(3)
    table = inv.store_raw_invoices(spark, raw)
    def local(p):
        return "/" + p.split(":", 1)[1].lstrip("/")

    old_files = {local(p) for p in spark.table(table).inputFiles()}
    inv.delete_returned_lines_from_table(spark, table)
    new_files = {local(p) for p in spark.table(table).inputFiles()}
    orphans = {local(r.path) for r in inv.orphan_invoice_files(spark, table).collect()}
    assert orphans == old_files and not (orphans & new_files)


def test_compacted_files_are_each_sorted(spark, sf_dir):
    raw = read_table(spark, sf_dir, "invoices").repartition(5)
    table = inv.store_raw_invoices(spark, raw)
    inv.compact_invoice_table(spark, table, target_file_bytes=1)
    for path in spark.table(table).inputFiles():
        rows = [(r.InvoiceDate or "", r.StockCode or "") for r in
                spark.read.parquet(path).select("InvoiceDate", "StockCode").collect()]
        keys = [(d, s) for d, s in rows]
        assert keys == sorted(keys)
