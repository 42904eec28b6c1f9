"""Physical-plan checks: native expressions only, pushed-down filters, pruned columns, bounded broadcasts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.plans import baskets, flights, houses, invoices, markets, payments, rides, staff, texts
from quarry.sources.tables import read_table

BATCH_JOBS = [
    invoices.run_gain_report, invoices.run_revenue_share_by_country, invoices.run_distinct_customers_by_country,
    invoices.run_quarantine_invoice_rows, payments.run_merge_payment_feeds, payments.run_reconcile_payments_notices,
    payments.run_payment_key_violations, houses.run_resident_payment_totals, houses.run_unpaid_credential_months,
    staff.run_salary_windows, staff.run_salary_gaps, markets.run_profile_quotes, flights.run_delay_summary,
    rides.run_label_ride_stations, rides.run_route_rides_by_calendar, baskets.run_latest_event_per_day,
    baskets.run_flatten_basket_events, texts.run_word_count, texts.run_extract_comments,
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    df = invoices.gain_report(invoices.load_invoices(read_table(spark, sf_dir, "invoices")))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(StockCode)" in text
    assert "Description" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "InvoiceNo" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_aggregation_is_partial_before_the_shuffle(spark, sf_dir):
    df = invoices.gain_report(invoices.load_invoices(read_table(spark, sf_dir, "invoices")))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text


def test_lookup_broadcast_only_when_small(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(rel.join_lookup(big, small, "k", max_broadcast_rows=100))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(rel.join_lookup(big, small, "k", max_broadcast_rows=5))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_top_k_is_not_a_full_sort(spark, sf_dir):
    text = flights.top_delayed_flights(read_table(spark, sf_dir, "flights"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "TakeOrderedAndProject" in text


def test_hot_key_join_is_split(spark):
    # A third of the rows share one key; thresholds are scaled down to this test's size.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(30000).select(
            F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
        lookup = spark.range(30000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
        joined = rows.join(lookup, "k")
        executed = joined._jdf.queryExecution().executedPlan()
        executed.executeCollect()
        assert "SortMergeJoin(skew=true)" in executed.toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
