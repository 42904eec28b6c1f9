"""Small hand-checked cases: parallel arrays, last row per day, one-sided keys, sums, parsed stream lines."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import relational as rel
from quarry.operators import windows as win
from quarry.operators.nested import flatten_parallel
from quarry.sources import files
from quarry.sources.tables import schema_of
from quarry.streaming import core
from quarry.streaming import jobs as sj


def test_parallel_arrays_pair_by_position(spark, scratch):
    # Made-up deliveries: parts and the shelf of each; the second lists one shelf too few.
    deliveries = [{"truck": 7, "parts": ["bolt", "hinge"], "shelves": [31, 4]},
                  {"truck": 9, "parts": ["latch", "bolt", "screw"], "shelves": [12, 31]}]
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/deliveries.json", "w") as fh:
        json.dump(deliveries, fh)
    df = files.read_json(spark, f"{scratch}/in", multiline=True)
    rows = {(r.truck, r.parts): r.shelves for r in flatten_parallel(df, "parts", ["shelves"], ["truck"]).collect()}
    assert rows == {(7, "bolt"): 31, (7, "hinge"): 4, (9, "latch"): 12, (9, "bolt"): 31, (9, "screw"): None}


def test_row_with_latest_time_of_each_day(spark):
    # Made-up gate readings over three days, not in order of time.
    rows = [("2024-11-02 23:59:59", 14), ("2024-11-02 00:10:00", 90), ("2024-11-04 08:00:00", 3),
            ("2024-11-03 17:45:00", 55), ("2024-11-03 17:44:00", 56)]
    df = spark.createDataFrame(rows, "at string, reading int").withColumn("ts", F.to_timestamp("at")).withColumn(
        "day", F.to_date("ts"))
    assert sorted(r.reading for r in win.latest_per_group(df, "day", "ts", ["reading"]).collect()) == [3, 14, 55]


def test_rows_from_one_side_only(spark):
    ordered = spark.createDataFrame([("tea", 2), ("rice", 1), ("rice", 5)], "item string, size int")
    shipped = spark.createDataFrame([("rice", 5), ("tea", 3)], "item string, size int")
    got = sorted(map(tuple, rel.exclusive_rows(ordered, shipped, ["item", "size"], "side", "open", "extra").collect()))
    assert got == [("rice", 1, "open"), ("tea", 2, "open"), ("tea", 3, "extra")]


def test_sum_by_group(spark):
    # Made-up tank levels.
    df = spark.createDataFrame([("west", 1.25), ("east", None), ("west", -0.5), ("north", 8.0)], "tank string, level double")
    got = {r.tank: r.total for r in df.groupBy("tank").agg(F.sum("level").alias("total")).collect()}
    assert got == {"west": 0.75, "east": None, "north": 8.0}


def test_parsed_score_lines_stream(spark, scratch):
    # Made-up ratings: a lone word, a doubled space, and a score that is no number.
    parts = [["aaa Hills 2.5", "bbb Coast 9"], ["ccc Hills 7", "ddd  Coast", "alone"], ["eee Coast n/a", "fff Plain 1"]]
    os.makedirs(f"{scratch}/in")
    for i, lines in enumerate(parts):
        with open(f"{scratch}/in/{i}.txt", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    stream = core.file_stream(spark, f"{scratch}/in", T.StructType([T.StructField("value", T.StringType())]),
                              fmt="text", max_files=1)
    core.run_complete(sj.parsed_average_stream(stream), f"{scratch}/out", f"{scratch}/cp")
    schema = schema_of("region STRING, avg_score DOUBLE")
    got = {r.region: r.avg_score for r in core.latest_complete(spark, f"{scratch}/out", schema).collect()}
    assert (got["Hills"], got["Coast"], got["Plain"]) == (4.75, 9.0, 1.0)


def test_sql_over_a_stream(spark, sf_dir, scratch):
    quotes = sj.quote_stream(spark, sf_dir)
    wide = core.stream_sql(quotes, "quotes_live",
                           "SELECT Name, Date, High - Low AS spread FROM quotes_live WHERE High - Low > 10")
    core.run_append(wide, f"{scratch}/out", f"{scratch}/cp")
    expected = spark.read.parquet(os.path.join(sf_dir, "quotes.parquet")).where("High - Low > 10").count()
    assert spark.read.parquet(f"{scratch}/out").count() == expected


def test_map_lookup_in_a_predicate(spark):
    from quarry.functions.core import element_of
    # Made-up stock levels per depot.
    df = spark.createDataFrame([("oak", {"north": 4}), ("ash", {"north": 31, "south": 0}), ("elm", None)],
                               "wood string, stock map<string,bigint>")
    assert [r.wood for r in df.where(element_of("stock", "north") > 10).collect()] == ["ash"]
    assert [r.wood for r in df.where(element_of("stock", "south").isNull()).collect()] == ["oak", "elm"]


def test_map_then_sum(spark):
    df = spark.createDataFrame([(-4,), (11,), (None,)], "x long")
    assert df.agg(F.sum(F.col("x") * 3 - 2).alias("s")).first().s == 17


def test_rate_stream_with_continuous_trigger(spark, scratch):
    core.run_to_memory(core.rate_stream(spark, rows_per_second=5, num_partitions=1), "rate_rows",
                       {"continuous": "1 second"}, 8, f"{scratch}/cp")
    assert spark.table("rate_rows").count() > 0


def test_rate_stream_with_fixed_interval(spark, scratch):
    report = core.run_to_memory(core.rate_stream(spark, rows_per_second=10, num_partitions=1), "rate_batches",
                                {"processingTime": "1 second"}, 6, f"{scratch}/cp")
    assert report.batches >= 1 and spark.table("rate_batches").count() > 0
