"""Payment feed jobs against the same results computed in DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import tables
from quarry.plans import payments as pay
from quarry.sources.tables import PAYMENT_LINES_SCHEMA, PAYMENT_NOTICES_SCHEMA
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.fixture(params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.mark.parametrize("fn,sql", [
    (pay.run_clean_payments, pay.CLEAN_PAYMENTS_SQL),
    (pay.run_clean_notifications, pay.CLEAN_NOTIFICATIONS_SQL),
    (pay.run_merge_payment_feeds, pay.MERGE_PAYMENT_FEEDS_SQL),
    (pay.run_fill_missing_payment_amounts, pay.FILL_MISSING_PAYMENT_AMOUNTS_SQL),
    (pay.run_payment_key_violations, pay.PAYMENT_KEY_VIOLATIONS_SQL),
    (pay.run_reconcile_payments_notices, pay.RECONCILE_PAYMENTS_NOTICES_SQL),
    (pay.run_apply_payment_notices, pay.APPLY_PAYMENT_NOTICES_SQL),
    (pay.run_payment_status_method_crosstab, pay.PAYMENT_STATUS_METHOD_CROSSTAB_SQL),
    (pay.run_late_payment_lag, pay.LATE_PAYMENT_LAG_SQL),
])
def test_against_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), duckdb_frame(base, sql), rel=0)


def _lines(spark, values):
    rows = [("f.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, PAYMENT_LINES_SCHEMA)


def test_strict_line_parsing(spark):
    # Made-up feed lines; most are deliberately corrupted.
    months = ",".join(["1"] * 12)
    good = f"7,8,10.5,paid,card,2024-01-01T00:00:00Z,H01-00000A,2024-01-01,2024,{months}"
    rows = [
        "pay_id,order_id,amount,status,payment_method,payment_timestamp,house_id,created,year," + ",".join(
            f"m{i:02d}" for i in range(1, 13)),
        "",
        good,
        good,
        good + ",extra",
        good.replace("7,8,", "7.0,8,", 1),
        good.replace("7,8,", " 007 ,8,", 1),
        good.replace(",2024,1,", ",2024,NULL,", 1),
        good.replace("10.5", "", 1),
        good.replace("10.5", "10,5", 1),
        good.replace("paid", '"paid, late"', 1),
        ",".join(good.split(",")[:20]),
    ]
    parsed = pay.parse_payment_lines(_lines(spark, rows)).select("pay_id").collect()
    assert sorted(r.pay_id for r in parsed) == [7, 7, 7, 7]


def test_notification_ids(spark):
    # Made-up notification rows covering each kind of pay id text.
    texts = ["123", " 123 ", "0042", "+5", "-5", "", "N/A", "#12", "12.0", None, "99999999999999999999"]
    rows = [(t, 1, "Approved ", 1.0, "h", "2024-01-01T00:00:00Z", 2024) + (0,) * 12 for t in texts]
    df = spark.createDataFrame(rows, PAYMENT_NOTICES_SCHEMA)
    got = pay.clean_notifications(df).collect()
    assert sorted(r.pay_id for r in got) == [-5, 5, 42, 123, 123]
    assert {r.status for r in got} == {"APPROVED "}


def test_merge_conflict_raises(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "k long, v string")
    with pytest.raises(tables.MergeConflict):
        tables.merge_rows(target, source, ["k"], sets={"v": F.col("src__v")})


def test_merge_updates_every_repeat_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n")], "k long, v string")
    source = spark.createDataFrame([(1, "x"), (3, "y")], "k long, v string")
    got = tables.merge_rows(target, source, ["k"], sets={"v": F.col("src__v")}).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(1, "x"), (1, "x"), (2, "b"), (None, "n"), (3, "y")], key=repr)


def test_delimited_round_trip_keeps_nulls(spark, scratch):
    from quarry.sources.files import read_delimited, write_delimited
    rows = [(1, None, "a,b", ""), (2, 2.5, None, "x")]
    df = spark.createDataFrame(rows, "id long, amount double, status string, ts string")
    write_delimited(df, f"{scratch}/out")
    back = read_delimited(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
