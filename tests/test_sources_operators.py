"""Round trips of the file sources and sinks, and checks of the generic operators on built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import core as fx
from quarry.functions import udfs
from quarry.operators import aggregates as agg
from quarry.operators import documents as docs
from quarry.operators import relational as rel
from quarry.operators import tables
from quarry.operators import windows as win
from quarry.sources import files
from quarry.sources.tables import read_table


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def nations(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "nation.parquet"))


def test_csv_json_text_avro_parquet_round_trips(spark, sf_dir, scratch):
    rides = read_table(spark, sf_dir, "rides")
    for name, write, read in [
        ("csv", files.write_csv, lambda p: spark.read.schema(rides.schema).option("header", True).csv(p)),
        ("json", files.write_json, lambda p: spark.read.schema(rides.schema).json(p)),
        ("avro", files.write_avro, lambda p: files.read_binary_table(spark, p, "avro")),
        ("parquet", files.write_parquet, lambda p: files.read_binary_table(spark, p, "parquet")),
    ]:
        path = f"{scratch}/{name}"
        write(rides, path)
        assert _bag(read(path).select(*rides.columns)) == _bag(rides), name
        with pytest.raises(Exception):
            write(rides, path)
    files.write_text(rides.select("ride_id"), f"{scratch}/text")
    assert sorted(r.value for r in files.read_text(spark, f"{scratch}/text").collect()) == sorted(
        r.ride_id for r in rides.collect())


def test_text_output_needs_one_string_column(spark, scratch):
    with pytest.raises(ValueError):
        files.write_text(spark.range(3), f"{scratch}/t")


def test_csv_after_preamble_and_clean_reading(spark, scratch):
    # Made-up exports: a preamble line above the header, and a malformed record.
    os.makedirs(f"{scratch}/pre")
    with open(f"{scratch}/pre/a.csv", "w") as fh:
        fh.write("exported by tool\nid,name\n1,a\n2,b\n")
    with open(f"{scratch}/pre/b.csv", "w") as fh:
        fh.write("another preamble\nid,name\n3,c\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    got = files.read_csv_after_preamble(spark, f"{scratch}/pre", schema)
    assert _bag(got) == [(1, "a"), (2, "b"), (3, "c")]
    os.makedirs(f"{scratch}/dirty")
    with open(f"{scratch}/dirty/a.csv", "w") as fh:
        fh.write("id,name\n1,a\nx,b\n3,c\n")
    clean = files.read_csv_clean(spark, f"{scratch}/dirty", schema)
    assert _bag(clean.select("name")) == [("a",), ("c",)]
    assert clean.count() == 2


def test_text_files_carry_their_names(spark, scratch):
    os.makedirs(f"{scratch}/t/sub")
    with open(f"{scratch}/t/sub/one.txt", "w") as fh:
        fh.write("x\ny\n")
    got = files.read_text_files(spark, f"{scratch}/t")
    assert {fx_name.split("/")[-1] for fx_name in [r.file_name for r in got.collect()]} == {"one.txt"}
    whole = files.read_whole_files(spark, f"{scratch}/t").collect()
    assert len(whole) == 1 and whole[0].text == "x\ny\n"


def test_exclusive_rows_golden(spark):
    a = spark.createDataFrame([(None,), (7,), (-3,)], "id long")
    b = spark.createDataFrame([(512,), (7,), (512,), (68,)], "id long")
    assert _bag(rel.exclusive_rows(a, b, ["id"])) == sorted([(-3, "a"), (512, "b"), (68, "b")], key=str)


def test_joins_golden(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k long, l string")
    right = spark.createDataFrame([(3, "x"), (4, "y"), (5, "z"), (6, "w")], "k long, r string")
    counts = {how: left.join(right, "k", how).count() for how in ("inner", "left", "right", "full")}
    assert counts == {"inner": 2, "left": 4, "right": 4, "full": 6}
    assert rel.join_lookup(left, right, "k").count() == 2


def test_lookup_roles(spark):
    fact = spark.createDataFrame([(1, 10, 20)], "id long, a long, b long")
    dim = spark.createDataFrame([(10, "x"), (20, "y")], "key long, name string")
    out = rel.lookup_roles(fact, dim, "key", {"a": "start", "b": "end"})
    assert _bag(out.select("start_name", "end_name")) == [("x", "y")]


def test_attach_scalars_and_share(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "k string, v double")
    shares = agg.share_of_total(df, "v")
    assert _bag(shares) == [("a", 1.0, 25.0), ("b", 3.0, 75.0)]
    zero = spark.createDataFrame([("a", 0.0)], "k string, v double")
    assert _bag(agg.share_of_total(zero, "v")) == [("a", 0.0, None)]


def test_vector_sum_golden(spark):
    df = spark.createDataFrame([("k", [0.5, -7.0]), ("k", [2.0, 1.0])], "key string, v array<double>")
    got = agg.vector_sum(df, ["key"], "v", [100.0, 6.0]).collect()[0].vector
    assert got == [102.5, 0.0]


def test_observed_total_golden(spark, scratch):
    df = spark.createDataFrame([(-9,), (130,), (17,)], "x long")
    observed, obs = agg.observed_total(df, F.sum("x").alias("total"))
    observed.write.parquet(f"{scratch}/obs")
    assert obs.get["total"] == 138


def test_bucket_rates_boundaries(spark):
    df = spark.createDataFrame([(5000, 0.3), (5001, None), (10000, 0.2), (20001, 0.5)], "SALARY int, c double")
    got = _bag(agg.bucket_rates(df, "SALARY", [5000, 10000, 20000], F.col("c") > 0.2))
    assert got == [(0, 1, 100.0), (1, 2, 0.0), (2, 0, None), (3, 1, 100.0)]


def test_cross_tab_zero_fill(spark):
    df = spark.createDataFrame([("PAID", "CARD"), ("PAID", None), (None, "CASH")], "status string, m string")
    got = _bag(agg.cross_tab(df, "status", "m", ["CARD", "CASH"], null_col="none"))
    assert got == [("PAID", 1, 0, 1), ("null", 0, 1, 0)]


def test_rank_stats_match_plain_windows(spark, sf_dir):
    staff = read_table(spark, sf_dir, "staff").where("SALARY IS NOT NULL")
    stats = win.descending_rank_stats(staff.select("EMPLOYEE_ID", "DEPARTMENT_ID", "SALARY"),
                                      ["DEPARTMENT_ID"], "SALARY", "EMPLOYEE_ID")
    plain = win.trailing_max(win.rank_within(staff, ["DEPARTMENT_ID"], "SALARY"), ["DEPARTMENT_ID"], "SALARY",
                             "EMPLOYEE_ID")
    plain = win.forward_max(plain, ["DEPARTMENT_ID"], "SALARY")
    a = _bag(stats.select("EMPLOYEE_ID", "rank", "trailing_max", "group_max"))
    b = _bag(plain.select("EMPLOYEE_ID", "rank", "trailing_max", "forward_max"))
    assert a == b


def test_latest_per_group_golden(spark):
    df = spark.createDataFrame([("d1", 5, "x"), ("d1", 7, "b"), ("d1", 7, "a"), ("d2", 1, "z")],
                               "day string, t long, who string")
    assert _bag(win.latest_per_group(df, "day", "t", ["who"])) == [("d1", 7, "a"), ("d2", 1, "z")]


def test_table_changes(spark, scratch):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, "c", 30)], "id int, role string, salary int")
    tables.create_table_as(df, "emp_t", f"{scratch}/emp")
    tables.rewrite_table(spark, "emp_t", tables.delete_rows(tables.read_table(spark, "emp_t"), F.col("salary") > 20))
    assert _bag(tables.read_table(spark, "emp_t")) == [(1, "a", 10), (2, "b", None)]
    tables.rewrite_table(spark, "emp_t", tables.update_rows(
        tables.read_table(spark, "emp_t"), F.col("id") == 1, {"salary": F.col("salary") * 2, "role": F.upper("role")}))
    assert _bag(tables.read_table(spark, "emp_t")) == [(1, "A", 20), (2, "b", None)]
    out = tables.evolve_table(spark, "emp_t", [tables.AddColumn("region", "string", after="id"),
                                               tables.RenameColumn("role", "title"),
                                               tables.WidenColumn("salary", "bigint"),
                                               tables.MoveColumn("salary", first=True),
                                               tables.DropColumn("region")])
    assert out.columns == ["salary", "id", "title"]
    assert dict(out.dtypes)["salary"] == "bigint"
    assert tables.set_identifier(spark, "emp_t", ["id"])
    assert tables.table_properties(spark, "emp_t")[tables.IDENTIFIER_PROPERTY] == "id"


def test_partitioned_rewrite_and_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "id int, p string")
    tables.create_table_as(df, "part_t", f"{scratch}/part", partition_by=["p"])
    tables.overwrite_partition(spark.createDataFrame([(9, "x")], "id int, p string"), "part_t", {"p": "x"})
    assert _bag(tables.read_table(spark, "part_t")) == [(3, "y"), (9, "x")]
    tables.rewrite_table(spark, "part_t", tables.delete_rows(tables.read_table(spark, "part_t"), F.col("p") == "y"))
    assert _bag(tables.read_table(spark, "part_t")) == [(9, "x")]
    assert tables.read_table(spark, "part_t").columns == ["id", "p"]


def test_expired_versions(spark):
    import datetime as dt
    rows = [("r", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(200)]
    log = spark.createDataFrame(rows, "dataset string, version_date date")
    got = tables.expired_versions(log, "dataset", "version_date", dt.date(2024, 6, 1), keep=50)
    dates = sorted(r.version_date for r in got.collect())
    assert dates[-1] == dt.date(2024, 5, 29) and len(dates) == 150


def test_documents_find_update_replace(spark):
    coll = spark.createDataFrame([(1, "a", (1, "x")), (2, "b", (2, "y")), (3, "b", (3, "z"))],
                                 "_id long, name string, info struct<n:int,s:string>")
    assert docs.find(coll, F.col("name") == "b", one=True).collect()[0]._id == 2
    upd = docs.update_documents(coll, F.col("name") == "b", {"info.s": F.lit("q")}, many=False)
    assert _bag(upd.select("_id", "info.s")) == [(1, "x"), (2, "q"), (3, "z")]
    rep = docs.replace_one(coll.select("_id", "name"), F.col("name") == "b", {"name": "c"})
    assert _bag(rep) == [(1, "a"), (2, "c"), (3, "b")]
    more = docs.insert_documents(coll.select("_id", "name"), spark.createDataFrame([(4, True)], "_id long, flag boolean"))
    assert more.count() == 4 and "flag" in more.columns


def test_functions(spark):
    df = spark.createDataFrame([("a/b/c.txt", " 0042 ", "2024-07-01 00:30:00")], "p string, n string, t string")
    row = df.select(fx.base_name("p").alias("b"), fx.strict_long("n").alias("n"),
                    fx.weekday_in_zone(fx.parse_timestamp("t"), "Europe/London").alias("w"),
                    fx.split_field(F.lit("a b c"), " ", 1).alias("f"),
                    fx.element_of(F.array(F.lit(1)), 3).alias("e")).collect()[0]
    assert (row.b, row.n, row.w, row.f, row.e) == ("c.txt", 42, 0, "b", None)
    # 23:30 UTC on Sunday 30 June 2024 is already Monday in London.
    sunday = spark.createDataFrame([("2024-06-30 23:30:00",)], "t string")
    assert sunday.select(fx.weekday_in_zone(fx.parse_timestamp("t"), "Europe/London")).first()[0] == 0


def test_udf_extension_points(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 6.0)], "k long, v double")
    plus = udfs.scalar_udf(lambda x: x + 1.0, "double")
    assert _bag(df.select(plus("v"))) == [(3.0,), (5.0,), (7.0,)]
    doubled = udfs.pandas_batches(df, lambda pdf: pdf.assign(v=pdf.v * 2), "k long, v double")
    assert _bag(doubled) == [(1, 4.0), (1, 8.0), (2, 12.0)]
    means = udfs.group_aggregate(df, ["k"], "v", lambda s: float(s.mean()), "double", "m")
    assert _bag(means) == [(1, 3.0), (2, 6.0)]
    udfs.sql_udf(spark, "add_one", lambda x: x + 1, "long")
    assert spark.sql("SELECT add_one(41) AS x").first().x == 42
    vec = udfs.vectorized_udf(lambda s: s * 10, "double")
    assert _bag(df.select(vec("v"))) == [(20.0,), (40.0,), (60.0,)]


def test_rename_properties_repartition_drop(spark, scratch):
    df = spark.createDataFrame([(1, "x", 5), (2, "y", 6)], "id int, p string, v int")
    tables.create_table_as(df, "ren_a", f"{scratch}/ren")
    tables.rename_table(spark, "ren_a", "ren_b")
    tables.set_properties(spark, "ren_b", {"steward": "finance"})
    assert tables.table_properties(spark, "ren_b")["steward"] == "finance"
    out = tables.repartition_table(spark, "ren_b", ["p"])
    assert tables.partition_columns(spark, "ren_b") == ["p"] and _bag(out) == _bag(df)
    out = tables.repartition_table(spark, "ren_b", [])
    assert tables.partition_columns(spark, "ren_b") == [] and _bag(out) == _bag(df)
    tables.drop_table(spark, "ren_b")
    assert not spark.catalog.tableExists("ren_b")


def test_table_function_and_views(spark, sf_dir):
    class Tokens:
        def eval(self, text: str):
            for token in (text or "").split():
                yield (token,)

    tokens = udfs.table_function(Tokens, "token string")
    got = sorted(r.token for r in tokens(F.lit("a bb a")).collect())
    assert got == ["a", "a", "bb"]
    staff = read_table(spark, sf_dir, "staff")
    staff.createOrReplaceTempView("staff_view")
    staff.createOrReplaceGlobalTempView("staff_global")
    local = spark.sql("SELECT DEPARTMENT_ID, COUNT(*) AS n FROM staff_view GROUP BY DEPARTMENT_ID")
    shared = spark.sql("SELECT COUNT(*) AS n FROM global_temp.staff_global")
    assert local.agg(F.sum("n")).first()[0] == shared.first().n == staff.count()


def test_replace_partition_range_empties_dates_without_rows(spark, scratch):
    import datetime as dt
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 1)
    df = spark.createDataFrame([(1, d1), (2, d2), (3, d3)], "v int, d date")
    tables.create_table_as(df, "range_t", f"{scratch}/range", partition_by=["d"])
    tables.replace_partition_range(spark.createDataFrame([(9, d2)], "v int, d date"), "range_t", "d",
                                   dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert _bag(tables.read_table(spark, "range_t")) == [(3, d3), (9, d2)]


def test_bucketed_table_survives_rewrites_and_skips_the_shuffle(spark, scratch):
    df = spark.range(2000).select((F.col("id") % 300).alias("k"), F.col("id").alias("v"))
    tables.create_table_as(df, "bucketed_t", f"{scratch}/bucketed", bucket_by=["k"], buckets=8)
    tables.rewrite_table(spark, "bucketed_t", tables.delete_rows(tables.read_table(spark, "bucketed_t"),
                                                                  F.col("v") < 100))
    assert tables.bucket_spec(spark, "bucketed_t") == (["k"], 8)
    assert tables.read_table(spark, "bucketed_t").count() == 1900
    plan = spark.table("bucketed_t").groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan


def test_audit_counts_repeats(spark, scratch):
    main = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "id int, v string")
    tables.create_table_as(main, "audit_main", f"{scratch}/am")
    tables.stage_changes(spark, "audit_main", "audit_copy",
                         lambda df: df.where("id != 2").unionByName(spark.createDataFrame([(1, "a"), (4, "d")], df.schema)),
                         f"{scratch}/ac")
    got = sorted(map(tuple, tables.audit_changes(spark, "audit_main", "audit_copy").collect()), key=repr)
    assert got == sorted([(1, "a", "added"), (4, "d", "added"), (2, "b", "removed")], key=repr)


def test_exact_mean_handles_large_values(spark):
    df = spark.createDataFrame([(1e15,), (3e15,), (None,)], "x double")
    assert df.agg(fx.exact_mean("x").alias("m")).first().m == 2e15
    assert df.agg(fx.exact_total("x").alias("t")).first().t == 4e15


def test_merge_condition_that_fails_leaves_the_row(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 50)], "k long, v string, n long")
    source = spark.createDataFrame([(1, "x", 7), (2, "y", 60), (3, "z", 1)], "k long, v string, n long")
    got = tables.merge_rows(target, source, ["k"], sets={"v": F.col("src__v"), "n": F.col("src__n")},
                            when_matched=F.col("src__n") > F.col("n") + 5).collect()
    assert sorted(map(tuple, got)) == [(1, "a", 5), (2, "y", 60), (3, "z", 1)]


def test_scale_settings():
    from quarry.session import scale_settings
    conf = scale_settings(100 * 2 ** 40)
    assert conf["spark.sql.shuffle.partitions"] == str(409600)
    assert scale_settings(10)["spark.sql.shuffle.partitions"] == "8"


def test_more_csv_readers_and_single_file_output(spark, scratch):
    # Made-up export with codes that must keep their leading zeros.
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/a.csv", "w") as fh:
        fh.write("sku,pic,when,qty\n007,a.png,2024-01-02 03:04:05,3\n010,NULL,bad date,4\n")
    cols = files.read_csv_columns(spark, f"{scratch}/csv", ["sku", "when"], date_columns=["when"])
    got = sorted((r.sku, str(r.when)) for r in cols.collect())
    assert got == [("007", "2024-01-02 03:04:05"), ("010", "None")]
    typed = files.read_typed(spark, f"{scratch}/csv", T.StructType([
        T.StructField("sku", T.IntegerType()), T.StructField("pic", T.StringType()),
        T.StructField("when", T.StringType()), T.StructField("qty", T.IntegerType())]), header=True)
    assert sorted(r.sku for r in typed.collect()) == [7, 10]
    inferred = files.read_csv_inferred(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes)["qty"] == "int"
    files.write_single_csv(inferred, f"{scratch}/single")
    parts = [n for n in os.listdir(f"{scratch}/single") if n.endswith(".csv")]
    assert len(parts) == 1
    plain = files.read_csv(spark, f"{scratch}/single")
    assert plain.count() == 2 and all(t == "string" for _, t in plain.dtypes)


def test_salted_join_matches_plain_join(spark):
    # Made-up rows where one key holds most of the big side.
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (3, 1), (None, 5)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k long, name string")
    for how in ("inner", "left", "full"):
        salted = rel.salted_join(big, small, ["k"], how, salts=8)
        plain = big.join(small, ["k"], how)
        assert _bag(salted.select(*plain.columns)) == _bag(plain), how
