"""House register and staff jobs against the same results computed in DuckDB, plus hand-built hierarchies."""

from __future__ import annotations

import pytest

from quarry.operators.graphs import chain_to_root
from quarry.plans import houses as hs
from quarry.plans import staff as st
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.fixture(params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.mark.parametrize("fn,sql", [
    (hs.run_clean_residents, hs.CLEAN_RESIDENTS_SQL),
    (hs.run_clean_houses, hs.CLEAN_HOUSES_SQL),
    (hs.run_clean_house_credentials, hs.CLEAN_HOUSE_CREDENTIALS_SQL),
    (hs.run_load_house_tables, hs.LOAD_HOUSE_TABLES_SQL),
    (hs.run_unmatched_houses, hs.UNMATCHED_HOUSES_SQL),
    (hs.run_resident_payment_totals, hs.RESIDENT_PAYMENT_TOTALS_SQL),
    (hs.run_unpaid_credential_months, hs.UNPAID_CREDENTIAL_MONTHS_SQL),
    (hs.run_credential_month_totals, hs.CREDENTIAL_MONTH_TOTALS_SQL),
    (hs.run_refresh_house_register, hs.REFRESH_HOUSE_REGISTER_SQL),
    (st.run_convert_staff, st.CONVERT_STAFF_SQL),
    (st.run_salary_gaps, st.SALARY_GAPS_SQL),
    (st.run_top_payroll_department, st.TOP_PAYROLL_DEPARTMENT_SQL),
    (st.run_members_of_large_departments, st.MEMBERS_OF_LARGE_DEPARTMENTS_SQL),
    (st.run_top_earners_per_department, st.TOP_EARNERS_PER_DEPARTMENT_SQL),
    (st.run_salary_windows, st.SALARY_WINDOWS_SQL),
    (st.run_staff_reporting_depth, st.STAFF_REPORTING_DEPTH_SQL),
    (st.run_salary_band_rates, st.SALARY_BAND_RATES_SQL),
    (st.run_evolve_staff_schema, st.EVOLVE_STAFF_SCHEMA_SQL),
    (st.run_update_department_pay, st.UPDATE_DEPARTMENT_PAY_SQL),
    (st.run_stage_and_publish_staff_changes, st.STAGE_AND_PUBLISH_STAFF_CHANGES_SQL),
])
def test_against_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), duckdb_frame(base, sql), rel=0)


def test_chain_to_root_with_cycles_and_dangling(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10)]
    df = spark.createDataFrame(rows, "id long, parent long")
    got = {r.id: (r.depth, r.root) for r in chain_to_root(df, "id", "parent").collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1), 5: (0, 5), 6: (1, 5),
                   7: (None, None), 8: (None, None), 9: (None, None), 10: (None, None)}


def test_long_chain(spark):
    n = 300
    rows = [(i, i - 1 if i > 0 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, parent long")
    got = {r.id: (r.depth, r.root) for r in chain_to_root(df, "id", "parent").collect()}
    assert all(got[i] == (i, 0) for i in range(n))


def test_stage_publish_refuses_when_main_changed(spark, sf_dir):
    from quarry.operators import tables
    table = st.store_staff(spark, sf_dir)
    tables.stage_changes(spark, table, f"{table}_copy", lambda df: st.raise_department_pay(df, 50),
                         f"{spark.sparkContext.getCheckpointDir()}/branch_test")
    tables.rewrite_table(spark, table, tables.read_table(spark, table))
    with pytest.raises(tables.PublishRefused):
        tables.publish_changes(spark, table, f"{table}_copy")


def test_stage_and_publish_audit(spark, sf_dir):
    audit = st.run_stage_and_publish_staff_changes(spark, sf_dir)
    added = audit.where("change = 'added'").count()
    removed = audit.where("change = 'removed'").count()
    assert added == removed and added > 0
