"""Streaming jobs: drained streams equal the batch answer; restarts count nothing twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.sources.tables import PAYMENT_NOTICES_SCHEMA, QUOTES_SCHEMA, read_table
from quarry.streaming import core
from quarry.streaming import jobs as sj
from quarry.plans import payments as pay
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("fn,sql", [
    (sj.run_stream_quotes_to_table, sj.STREAM_QUOTES_TO_TABLE_SQL),
    (sj.run_stream_falling_days, sj.STREAM_FALLING_DAYS_SQL),
    (sj.run_stream_wide_range_days, sj.STREAM_WIDE_RANGE_DAYS_SQL),
    (sj.run_stream_close_open_delta, sj.STREAM_CLOSE_OPEN_DELTA_SQL),
    (sj.run_stream_price_extremes, sj.STREAM_PRICE_EXTREMES_SQL),
    (sj.run_stream_average_close, sj.STREAM_AVERAGE_CLOSE_SQL),
    (sj.run_stream_word_count, sj.STREAM_WORD_COUNT_SQL),
    (sj.run_stream_hourly_basket_events, sj.STREAM_HOURLY_BASKET_EVENTS_SQL),
    (sj.run_stream_notifications, sj.STREAM_NOTIFICATIONS_SQL),
    (sj.run_stream_dedup_notifications, sj.STREAM_DEDUP_NOTIFICATIONS_SQL),
    (sj.run_stream_line_amount_by_status, sj.STREAM_LINE_AMOUNT_BY_STATUS_SQL),
    (sj.run_stream_payments_with_history, sj.STREAM_PAYMENTS_WITH_HISTORY_SQL),
])
def test_drained_stream_equals_batch(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duckdb_frame(odd_dir, sql), rel=0)


def _split_into_files(df, folder, parts, prefix):
    df.repartition(parts).write.parquet(folder)
    names = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))
    for i, n in enumerate(names):
        os.rename(os.path.join(folder, n), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))
    return sorted(os.listdir(folder))


def test_average_close_survives_restart(spark, sf_dir, scratch):
    quotes = read_table(spark, sf_dir, "quotes")
    staged = f"{scratch}/staged"
    _split_into_files(quotes, staged, 6, "quotes")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = sorted(n for n in os.listdir(staged) if n.startswith("quotes-"))
    for n in files[:3]:
        os.link(os.path.join(staged, n), os.path.join(landing, n))
    root = f"{scratch}/job"
    sj.run_stream_average_close(spark, landing, root=root)
    # Restart with no new file, then with the remaining files.
    sj.run_stream_average_close(spark, landing, root=root)
    for n in files[3:]:
        os.link(os.path.join(staged, n), os.path.join(landing, n))
    got = sj.run_stream_average_close(spark, landing, root=root)
    assert_same_rows(got, duckdb_frame(sf_dir, sj.STREAM_AVERAGE_CLOSE_SQL), rel=0)


def test_at_most_ten_files_per_batch(spark, sf_dir, scratch):
    quotes = read_table(spark, sf_dir, "quotes")
    _split_into_files(quotes, f"{scratch}/q", 25, "quotes")
    report = core.run_append(sj.quote_stream(spark, f"{scratch}/q"), f"{scratch}/out", f"{scratch}/cp")
    assert report.batches == 3
    assert spark.read.schema(QUOTES_SCHEMA).parquet(f"{scratch}/out").count() == quotes.count()


def test_dedup_ignores_late_repeats_across_runs(spark, scratch):
    # Made-up notifications: the same notice arrives again in a later file.
    row = ("12", 5, "approved", 10.0, "H1", "2024-01-01T00:00:00Z", 2024) + (1,) * 12
    other = (" 13 ", 6, None, None, "H2", "2024-01-02T00:00:00Z", 2024) + (None,) * 12
    landing = f"{scratch}/in"
    spark.createDataFrame([row, row, other], PAYMENT_NOTICES_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    stream = lambda: pay.clean_notifications(core.file_stream(spark, landing, PAYMENT_NOTICES_SCHEMA,
                                                              recursive=True)).dropDuplicates()
    core.run_append(stream(), f"{scratch}/out", f"{scratch}/cp")
    spark.createDataFrame([row, other], PAYMENT_NOTICES_SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    core.run_append(stream(), f"{scratch}/out", f"{scratch}/cp")
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()), key=repr)
    assert got == sorted([(12, 5, "APPROVED", 10.0), (13, 6, None, None)], key=repr)


def test_ingest_files_once_and_report_empty_runs(spark, scratch):
    # Made-up feed file with a header, a blank line and a corrupted line.
    landing = f"{scratch}/landing"
    months = ",".join(["1"] * 12)
    good = f"7,8,10.5,paid,card,2024-01-01T00:00:00Z,H01-00000A,2024-01-01,2024,{months}"
    os.makedirs(f"{landing}/incoming/south")
    with open(f"{landing}/incoming/south/a.csv", "w") as fh:
        fh.write("pay_id,order_id\n" + good + "\n" + good + "\n\nbad,line\n")
    first = sj.ingest_payment_files(spark, landing, f"{scratch}/table", f"{scratch}/cp")
    second = sj.ingest_payment_files(spark, landing, f"{scratch}/table", f"{scratch}/cp")
    with open(f"{landing}/incoming/south/b.csv", "w") as fh:
        fh.write(good.replace("7,", "9,", 1) + "\n")
    third = sj.ingest_payment_files(spark, landing, f"{scratch}/table", f"{scratch}/cp")
    assert first.found_new_input and not second.found_new_input and third.found_new_input
    got = spark.read.schema(sj.INGESTED_SCHEMA).parquet(f"{scratch}/table")
    assert sorted((r.file_name, r.pay_id) for r in got.collect()) == [
        ("incoming/south/a.csv", 7), ("incoming/south/a.csv", 7), ("incoming/south/b.csv", 9)]


def test_complete_mode_emits_every_key_each_batch(spark, sf_dir, scratch):
    quotes = read_table(spark, sf_dir, "quotes")
    _split_into_files(quotes, f"{scratch}/q", 3, "quotes")
    core.run_complete(sj.price_extremes_stream(sj.quote_stream(spark, f"{scratch}/q", max_files=1)),
                      f"{scratch}/out", f"{scratch}/cp")
    names = quotes.select("Name").distinct().count()
    last = core.latest_complete(spark, f"{scratch}/out", sj.schema_of("Name STRING, min_close DOUBLE, max_close DOUBLE"))
    assert last.count() == names


def test_update_log_snapshot_keeps_the_answer(spark, sf_dir, scratch):
    quotes = read_table(spark, sf_dir, "quotes")
    staged = f"{scratch}/staged"
    _split_into_files(quotes, staged, 4, "quotes")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = sorted(n for n in os.listdir(staged) if n.startswith("quotes-"))
    for n in files[:2]:
        os.link(os.path.join(staged, n), os.path.join(landing, n))
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    schema = sj.schema_of("Name STRING, avg_close DOUBLE")
    core.run_update(sj.average_close_stream(sj.quote_stream(spark, landing, max_files=1)), out, cp)
    assert core.snapshot_update_log(spark, out, ["Name"], schema) is not None
    for n in files[2:]:
        os.link(os.path.join(staged, n), os.path.join(landing, n))
    core.run_update(sj.average_close_stream(sj.quote_stream(spark, landing, max_files=1)), out, cp)
    got = core.latest_per_key(spark, out, ["Name"], schema)
    assert_same_rows(got, duckdb_frame(sf_dir, sj.STREAM_AVERAGE_CLOSE_SQL), rel=0)


def _drop_commit(checkpoint, batch):
    for name in (str(batch), f".{batch}.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)


def test_replayed_batch_overwrites_its_own_output(spark, sf_dir, scratch):
    quotes = read_table(spark, sf_dir, "quotes")
    _split_into_files(quotes, f"{scratch}/q", 2, "quotes")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    schema = sj.schema_of("Name STRING, avg_close DOUBLE")
    first = core.run_update(sj.average_close_stream(sj.quote_stream(spark, f"{scratch}/q", max_files=1)), out, cp)
    assert first.batches == 2
    # A crash after the sink wrote batch 1 but before the commit: the commit marker is missing.
    _drop_commit(cp, 1)
    again = core.run_update(sj.average_close_stream(sj.quote_stream(spark, f"{scratch}/q", max_files=1)), out, cp)
    assert again.batches >= 1
    got = core.latest_per_key(spark, out, ["Name"], schema)
    assert_same_rows(got, duckdb_frame(sf_dir, sj.STREAM_AVERAGE_CLOSE_SQL), rel=0)
    appended_out, appended_cp = f"{scratch}/aout", f"{scratch}/acp"
    core.run_append(sj.quote_stream(spark, f"{scratch}/q", max_files=1), appended_out, appended_cp)
    _drop_commit(appended_cp, 1)
    core.run_append(sj.quote_stream(spark, f"{scratch}/q", max_files=1), appended_out, appended_cp)
    assert spark.read.schema(QUOTES_SCHEMA).parquet(appended_out).count() == quotes.count()


def test_bounded_dedup_forgets_old_rows(spark, scratch):
    # Made-up notifications: a repeat inside the window is dropped; once later events have moved the
    # watermark past it, the same notification is emitted again.
    row = ("12", 5, "approved", 10.0, "H1", "2024-01-01T00:00:00Z", 2024) + (1,) * 12
    other = ("13", 6, "approved", 20.0, "H2", "2024-03-01T00:00:00Z", 2024) + (1,) * 12
    another = ("14", 7, "approved", 30.0, "H3", "2024-03-01T12:00:00Z", 2024) + (1,) * 12
    late = ("12", 5, "approved", 10.0, "H1", "2024-03-02T00:00:00Z", 2024) + (1,) * 12
    landing = f"{scratch}/in"
    # State older than the watermark is dropped at the end of a batch, so the repeat comes two files later.
    for name, rows in (("a", [row, row]), ("b", [other]), ("c", [another]), ("d", [late])):
        spark.createDataFrame(rows, PAYMENT_NOTICES_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")

    def stream():
        src = core.file_stream(spark, landing, PAYMENT_NOTICES_SCHEMA, recursive=True, max_files=1)
        cleaned = pay.clean_notifications(src, keep=("created",)).withColumn(
            "at", F.to_timestamp("created", "yyyy-MM-dd'T'HH:mm:ssX"))
        return sj.dedup_stream(cleaned, ["pay_id", "order_id", "status", "amount"], "at", "1 day").drop("at")

    core.run_append(stream(), f"{scratch}/out", f"{scratch}/cp")
    got = sorted(r.pay_id for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [12, 12, 13, 14]
