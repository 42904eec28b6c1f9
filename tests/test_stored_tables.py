"""Streams over tables stored as folders, and table maintenance that must not lose stored data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import tables
from quarry.plans import flights, invoices, payments
from quarry.session import job_dir, unique_name
from quarry.sources import files
from quarry.sources.tables import read_table
from quarry.streaming import core, jobs


def test_stream_reads_a_table_stored_as_part_files(spark, sf_dir, scratch):
    quotes = read_table(spark, sf_dir, "quotes")
    quotes.repartition(3).write.parquet(f"{scratch}/quotes.parquet")
    assert jobs.run_stream_quotes_to_table(spark, scratch).count() == quotes.count() > 0


def test_live_files_are_never_orphans(spark):
    name = unique_name("places")
    rows = spark.createDataFrame([(1, "New Town"), (2, "Old: Town")], "id int, place string")
    rows.write.partitionBy("place").option("path", f"{job_dir(spark, name)}/data").saveAsTable(name)
    assert tables.orphan_files(spark, tables.table_root(spark, name), [name]).count() == 0


def test_failed_rerun_keeps_the_stored_partition(spark):
    name = unique_name("days")
    rows = spark.createDataFrame([(i, i) for i in range(1, 12)], "value int, day int")
    rows.write.partitionBy("day").option("path", f"{job_dir(spark, name)}/data").saveAsTable(name)
    broken = rows.withColumn("value", F.when(F.col("value") == 3, F.raise_error(F.lit("no"))).otherwise(F.col("value")).cast("int"))
    with pytest.raises(Exception):
        tables.replace_partition_range(broken, name, "day", 2, 10)
    assert spark.table(name).count() == 11
    tables.replace_partition_range(rows.where("day = 2"), name, "day", 2, 10)
    assert sorted(r.day for r in spark.table(name).collect()) == [1, 2, 11]


def test_sample_does_not_depend_on_the_split(spark, sf_dir):
    def drawn(size: str) -> list:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            return sorted(map(str, invoices.run_sample_invoice_lines(spark, sf_dir).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert drawn("20k") == drawn("128m")


def test_carrier_without_delays_and_empty_year(spark):
    schema = "flight_date date, airline string, departure_delay double, distance double"
    rows = spark.createDataFrame([(dt.date(2025, 1, 1), "QQ", None, 5.0)], schema)
    assert flights.approx_delay_quantiles(rows).collect()[0].asDict() == {"airline": "QQ", "p50": None, "p95": None}
    assert flights.delay_summary(rows.limit(0)).first()["delayed_pct"] is None


def test_only_null_amounts_are_filled(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),)], "amount double")
    assert sorted(str(r.amount) for r in payments.fill_missing_amounts(rows).collect()) == ["0.0", "nan"]


def test_rewrite_keeps_properties_and_checks_the_identity(spark):
    name = unique_name("owned")
    rows = spark.range(3)
    tables.create_table_as(rows, name, job_dir(spark, name))
    tables.set_properties(spark, name, {"steward": "the harbour's office"})
    assert tables.set_identifier(spark, name, ["id"])
    tables.rewrite_table(spark, name, tables.read_table(spark, name))
    assert tables.table_properties(spark, name)[tables.IDENTIFIER_PROPERTY] == "id"
    tables.rewrite_table(spark, name, rows.union(rows))
    kept = tables.table_properties(spark, name)
    assert kept["steward"] == "the harbour's office" and tables.IDENTIFIER_PROPERTY not in kept


def test_line_breaks_and_spaces_survive_delimited_text(spark, scratch):
    rows = spark.createDataFrame([(1, "one\ntwo"), (2, " a,b "), (3, None), (4, "")], "id int, note string")
    files.write_delimited(rows, f"{scratch}/notes")
    assert sorted(files.read_delimited(spark, f"{scratch}/notes", rows.schema).collect()) == sorted(rows.collect())


def test_file_names_are_read_as_written(spark, scratch):
    spark.createDataFrame([("x",)], "value string").write.text(f"{scratch}/a b+c")
    assert "/a b+c/" in files.read_text_files(spark, f"{scratch}/a b+c").first().file_name


def test_batches_without_a_match_count_zero_and_all_batches_are_reported(spark, scratch):
    lines = [(f"{'ERROR' if i % 2 else 'fine'} {i}",) for i in range(45)]
    spark.createDataFrame(lines, "value string").repartition(3).write.option("maxRecordsPerFile", 1).text(f"{scratch}/log")
    counts = jobs.count_error_tokens(spark, f"{scratch}/log", f"{scratch}/job").collect()
    assert sum(r.error_tokens for r in counts) == 22 and len(counts) == 5
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "30")
    try:
        stream = core.file_stream(spark, f"{scratch}/log", jobs.LOG_LINE_SCHEMA, fmt="text", max_files=1)
        report = core.run_append(stream, f"{scratch}/copy", f"{scratch}/copied")
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert (report.batches, report.input_rows) == (45, 45)
