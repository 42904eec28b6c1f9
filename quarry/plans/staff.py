"""HR jobs over the staff export: conversions, salary gaps and rankings, reporting chains, table changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tables
from quarry.operators.aggregates import bucket_rates
from quarry.operators.graphs import chain_to_root, subtree_totals
from quarry.operators.relational import attach_scalars
from quarry.operators.windows import descending_rank_stats, gap_to_group_extremes, top_per_group
from quarry.session import job_dir, unique_name
from quarry.sources.tables import read_table

# Dollars to pesos, and the mailbox domain given to staff addresses.
PESO_RATE = 16.44
MAIL_DOMAIN = "@staff.example"


def convert_staff(staff: DataFrame, rate: float = PESO_RATE, domain: str = MAIL_DOMAIN) -> DataFrame:
    """Six columns: salary converted at ``rate`` (a double), department as DEP_ID, full lower-case address."""
    return staff.select(
        "EMPLOYEE_ID", "FIRST_NAME", "LAST_NAME",
        (F.col("SALARY").cast("double") * F.lit(rate)).alias("SALARY"),
        F.col("DEPARTMENT_ID").alias("DEP_ID"),
        F.concat(F.lower("EMAIL"), F.lit(domain)).alias("EMAIL"),
    )


def salary_gaps(staff: DataFrame) -> DataFrame:
    """Gaps between each salary and the company's and the department's highest and lowest.

    Company extremes are a one-row aggregate broadcast to every row; department
    extremes are a grouped aggregate joined back (NULL departments form one).
    """
    company = attach_scalars(
        staff.select("EMPLOYEE_ID", "DEPARTMENT_ID", "SALARY"),
        [F.max("SALARY").alias("__cmax"), F.min("SALARY").alias("__cmin")],
    )
    with_dept = gap_to_group_extremes(company, ["DEPARTMENT_ID"], "SALARY", "gap_dept_max", "gap_dept_min")
    return with_dept.select(
        "EMPLOYEE_ID", "DEPARTMENT_ID", "SALARY",
        (F.col("__cmax") - F.col("SALARY")).cast("int").alias("gap_company_max"),
        (F.col("SALARY") - F.col("__cmin")).cast("int").alias("gap_company_min"),
        F.col("gap_dept_max").cast("int"), F.col("gap_dept_min").cast("int"),
    )


def department_totals(staff: DataFrame) -> DataFrame:
    """Summed non-NULL salary per (non-NULL) department."""
    return staff.where(F.col("DEPARTMENT_ID").isNotNull()).groupBy("DEPARTMENT_ID").agg(
        F.sum("SALARY").cast("bigint").alias("total_salary")
    )


def top_payroll_department(staff: DataFrame) -> DataFrame:
    """Departments whose summed salary equals the highest total (ties all kept)."""
    totals = department_totals(staff)
    best = attach_scalars(totals, [F.max("total_salary").alias("__best")])
    return best.where(F.col("total_salary") == F.col("__best")).drop("__best")


def members_of_large_departments(staff: DataFrame, limit: int = 300) -> DataFrame:
    """Employees whose department's summed salary is strictly above ``limit``."""
    large = department_totals(staff).where(F.col("total_salary") > limit).select("DEPARTMENT_ID")
    return staff.join(large, "DEPARTMENT_ID", "left_semi").select(
        "EMPLOYEE_ID", "FIRST_NAME", "LAST_NAME", "DEPARTMENT_ID", "SALARY"
    )


def top_earners_per_department(staff: DataFrame) -> DataFrame:
    """Employees holding their department's top salary; ties kept."""
    rows = staff.where(F.col("DEPARTMENT_ID").isNotNull() & F.col("SALARY").isNotNull())
    return top_per_group(rows, ["DEPARTMENT_ID"], "SALARY").select("DEPARTMENT_ID", "EMPLOYEE_ID", "SALARY")


def salary_windows(staff: DataFrame) -> DataFrame:
    """Per employee: rank in department, trailing maximum, gap to the maximum and forward maximum.

    Order within a department is salary descending, then employee id. The
    facts are computed over distinct (department, salary) pairs and joined
    back, so a department holding most of the staff is not sorted in one task.
    """
    rows = staff.where(F.col("SALARY").isNotNull()).select("EMPLOYEE_ID", "DEPARTMENT_ID", "SALARY")
    stats = descending_rank_stats(rows, ["DEPARTMENT_ID"], "SALARY", "EMPLOYEE_ID")
    return stats.select(
        "EMPLOYEE_ID", "DEPARTMENT_ID", "SALARY",
        F.col("rank").alias("salary_rank"),
        F.col("trailing_max").cast("int"),
        (F.col("group_max") - F.col("SALARY")).cast("int").alias("gap_to_max"),
        F.col("group_max").cast("int").alias("forward_max"),
    )


def staff_reporting_depth(staff: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Length of each employee's chain of managers and the employee at its top; NULL on a cycle."""
    out = chain_to_root(staff, "EMPLOYEE_ID", "MANAGER_ID", checkpoint_every=checkpoint_every)
    return out.select("EMPLOYEE_ID", F.col("depth").cast("int"), F.col("root").alias("top_id"))


def manager_team_totals(staff: DataFrame) -> DataFrame:
    """Per manager: direct reports, all reports at any depth, and the payroll of all of them (NULL if none has a salary).

    People whose chain of managers runs in a cycle report to each other; nobody reports to themselves.
    """
    below = subtree_totals(staff, "EMPLOYEE_ID", "MANAGER_ID", {
        "all_reports": F.lit(1).cast("bigint"), "payroll": F.col("SALARY").cast("bigint"),
        "paid": F.col("SALARY").isNotNull().cast("bigint")})
    direct = staff.where("MANAGER_ID <> EMPLOYEE_ID").groupBy(F.col("MANAGER_ID").alias("EMPLOYEE_ID")).agg(
        F.count("*").alias("direct_reports"))
    return below.where("all_reports > 0").join(direct, "EMPLOYEE_ID").select(
        "EMPLOYEE_ID", "direct_reports", "all_reports", F.when(F.col("paid") > 0, F.col("payroll")).alias("payroll"))


def salary_band_rates(staff: DataFrame, edges: Sequence[float] = (5000, 10000, 20000), threshold: float = 0.2) -> DataFrame:
    """Employees per right-closed salary band and the percentage with commission above ``threshold``."""
    return bucket_rates(staff, "SALARY", edges, F.col("COMMISSION_PCT") > threshold)


STAFF_SCHEMA_CHANGES = [
    tables.AddColumn("REGION", "string", after="LAST_NAME"),
    tables.RenameColumn("PHONE_NUMBER", "PHONE"),
    tables.WidenColumn("SALARY", "bigint"),
    tables.MoveColumn("EMAIL", first=True),
    tables.DropColumn("COMMISSION_PCT"),
]


def raise_department_pay(staff: DataFrame, department: int = 50) -> DataFrame:
    """In ``department``: salary times 1.1 rounded half up, missing commission set to 0.0."""
    new_salary = F.round(F.col("SALARY").cast("decimal(20,0)") * 11 / 10, 0).cast("int")
    return tables.update_rows(
        staff, F.col("DEPARTMENT_ID") == department,
        {"SALARY": new_salary, "COMMISSION_PCT": F.coalesce(F.col("COMMISSION_PCT"), F.lit(0.0))},
    )


# ----------------------------------------------------------------- jobs


def _staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff")


def store_staff(spark: SparkSession, base_dir: str) -> str:
    """Stores the staff export as a catalog table (the table the change jobs work on)."""
    table = unique_name("staff")
    tables.create_table_as(_staff(spark, base_dir), table, job_dir(spark, "staff"), if_not_exists=False)
    return table


def run_convert_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert_staff(_staff(spark, base_dir))


def run_salary_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_gaps(_staff(spark, base_dir))


def run_top_payroll_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_payroll_department(_staff(spark, base_dir))


def run_members_of_large_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return members_of_large_departments(_staff(spark, base_dir))


def run_top_earners_per_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_earners_per_department(_staff(spark, base_dir))


def run_salary_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_windows(_staff(spark, base_dir))


def run_staff_reporting_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_reporting_depth(_staff(spark, base_dir))


def run_manager_team_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return manager_team_totals(_staff(spark, base_dir))


def run_salary_band_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_band_rates(_staff(spark, base_dir))


def run_evolve_staff_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies the schema changes to a stored staff table in one rewrite; returns the table."""
    table = store_staff(spark, base_dir)
    return tables.evolve_table(spark, table, STAFF_SCHEMA_CHANGES)


def run_update_department_pay(spark: SparkSession, base_dir: str, department: int = 50) -> DataFrame:
    """Rewrites a stored staff table with the department's pay raised; returns the whole table."""
    table = store_staff(spark, base_dir)
    updated = raise_department_pay(tables.read_table(spark, table), department)
    tables.rewrite_table(spark, table, updated)
    return tables.read_table(spark, table)


def run_stage_and_publish_staff_changes(spark: SparkSession, base_dir: str, department: int = 50) -> DataFrame:
    """Stages a pay raise on a working copy, audits it against main, then publishes it.

    Returns the audit: one row per changed row with ``change`` = added/removed.
    """
    table = store_staff(spark, base_dir)
    copy = f"{table}_raise"
    tables.stage_changes(spark, table, copy, lambda df: raise_department_pay(df, department),
                         job_dir(spark, "staff_branch"))
    audit = tables.audit_changes(spark, table, copy)
    audit_path = f"{job_dir(spark, 'staff_audit')}"
    audit.write.parquet(audit_path)
    tables.publish_changes(spark, table, copy)
    return spark.read.parquet(audit_path)


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

CONVERT_STAFF_SQL = f"""
SELECT EMPLOYEE_ID, FIRST_NAME, LAST_NAME, CAST(SALARY AS DOUBLE) * {PESO_RATE} AS SALARY,
       DEPARTMENT_ID AS DEP_ID, lower(EMAIL) || '{MAIL_DOMAIN}' AS EMAIL
FROM staff"""

SALARY_GAPS_SQL = """
SELECT EMPLOYEE_ID, DEPARTMENT_ID, SALARY,
       CAST((SELECT max(SALARY) FROM staff) - SALARY AS INTEGER) AS gap_company_max,
       CAST(SALARY - (SELECT min(SALARY) FROM staff) AS INTEGER) AS gap_company_min,
       CAST(max(SALARY) OVER (PARTITION BY DEPARTMENT_ID) - SALARY AS INTEGER) AS gap_dept_max,
       CAST(SALARY - min(SALARY) OVER (PARTITION BY DEPARTMENT_ID) AS INTEGER) AS gap_dept_min
FROM staff"""

TOP_PAYROLL_DEPARTMENT_SQL = """
WITH t AS (SELECT DEPARTMENT_ID, CAST(SUM(SALARY) AS BIGINT) AS total_salary
           FROM staff WHERE DEPARTMENT_ID IS NOT NULL GROUP BY DEPARTMENT_ID)
SELECT * FROM t WHERE total_salary = (SELECT max(total_salary) FROM t)"""

MEMBERS_OF_LARGE_DEPARTMENTS_SQL = """
SELECT EMPLOYEE_ID, FIRST_NAME, LAST_NAME, DEPARTMENT_ID, SALARY FROM staff
WHERE DEPARTMENT_ID IN (SELECT DEPARTMENT_ID FROM staff WHERE DEPARTMENT_ID IS NOT NULL
                        GROUP BY DEPARTMENT_ID HAVING SUM(SALARY) > 300)"""

TOP_EARNERS_PER_DEPARTMENT_SQL = """
SELECT DEPARTMENT_ID, EMPLOYEE_ID, SALARY FROM (
  SELECT *, max(SALARY) OVER (PARTITION BY DEPARTMENT_ID) AS m FROM staff
  WHERE DEPARTMENT_ID IS NOT NULL AND SALARY IS NOT NULL)
WHERE SALARY = m"""

SALARY_WINDOWS_SQL = """
SELECT EMPLOYEE_ID, DEPARTMENT_ID, SALARY,
  CAST(rank() OVER (PARTITION BY DEPARTMENT_ID ORDER BY SALARY DESC) AS INTEGER) AS salary_rank,
  CAST(max(SALARY) OVER (PARTITION BY DEPARTMENT_ID ORDER BY SALARY DESC, EMPLOYEE_ID
                         ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS INTEGER) AS trailing_max,
  CAST(max(SALARY) OVER (PARTITION BY DEPARTMENT_ID) - SALARY AS INTEGER) AS gap_to_max,
  CAST(max(SALARY) OVER (PARTITION BY DEPARTMENT_ID ORDER BY SALARY
                         RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS INTEGER) AS forward_max
FROM staff WHERE SALARY IS NOT NULL"""

STAFF_REPORTING_DEPTH_SQL = """
WITH RECURSIVE walk(start_id, cur, depth) AS (
  SELECT EMPLOYEE_ID, EMPLOYEE_ID, 0 FROM staff
  UNION ALL
  SELECT w.start_id, s.MANAGER_ID, w.depth + 1
  FROM walk w JOIN staff s ON s.EMPLOYEE_ID = w.cur
  WHERE s.MANAGER_ID IN (SELECT EMPLOYEE_ID FROM staff) AND w.depth <= (SELECT count(*) FROM staff)
),
ends AS (SELECT start_id, max(depth) AS depth, arg_max(cur, depth) AS top FROM walk GROUP BY start_id)
SELECT start_id AS EMPLOYEE_ID,
       CAST(CASE WHEN depth <= (SELECT count(*) FROM staff) THEN depth END AS INTEGER) AS depth,
       CASE WHEN depth <= (SELECT count(*) FROM staff) THEN top END AS top_id
FROM ends"""

MANAGER_TEAM_TOTALS_SQL = """
WITH RECURSIVE links AS (SELECT s.EMPLOYEE_ID AS id, s.MANAGER_ID AS boss FROM staff s
                         WHERE s.MANAGER_ID <> s.EMPLOYEE_ID AND s.MANAGER_ID IN (SELECT EMPLOYEE_ID FROM staff)),
below(boss, id) AS (SELECT boss, id FROM links
                    UNION SELECT l.boss, b.id FROM below b JOIN links l ON l.id = b.boss)
SELECT b.boss AS EMPLOYEE_ID, count(*) FILTER (WHERE s.MANAGER_ID = b.boss) AS direct_reports, count(*) AS all_reports,
       CAST(sum(s.SALARY) AS BIGINT) AS payroll
FROM below b JOIN staff s ON s.EMPLOYEE_ID = b.id WHERE b.id <> b.boss GROUP BY b.boss"""

SALARY_BAND_RATES_SQL = """
WITH b AS (SELECT CASE WHEN SALARY <= 5000 THEN 0 WHEN SALARY <= 10000 THEN 1 WHEN SALARY <= 20000 THEN 2 ELSE 3 END AS band,
                  COMMISSION_PCT FROM staff WHERE SALARY IS NOT NULL),
c AS (SELECT band, COUNT(*) AS n, COUNT(*) FILTER (WHERE COMMISSION_PCT > 0.2) AS hits FROM b GROUP BY band)
SELECT CAST(bands.band AS INTEGER) AS band, CAST(coalesce(n, 0) AS BIGINT) AS employees,
       CASE WHEN n > 0 THEN hits * 100.0 / n END AS above_pct
FROM (VALUES (0), (1), (2), (3)) AS bands(band) LEFT JOIN c ON bands.band = c.band"""

EVOLVE_STAFF_SCHEMA_SQL = """
SELECT EMAIL, EMPLOYEE_ID, FIRST_NAME, LAST_NAME, CAST(NULL AS VARCHAR) AS REGION, PHONE_NUMBER AS PHONE,
       HIRE_DATE, JOB_ID, CAST(SALARY AS BIGINT) AS SALARY, MANAGER_ID, DEPARTMENT_ID
FROM staff"""

UPDATE_DEPARTMENT_PAY_SQL = """
SELECT EMPLOYEE_ID, FIRST_NAME, LAST_NAME, EMAIL, PHONE_NUMBER, HIRE_DATE, JOB_ID,
       CASE WHEN DEPARTMENT_ID = 50 THEN CAST(round(CAST(SALARY AS DECIMAL(20,0)) * 11 / 10) AS INTEGER) ELSE SALARY END AS SALARY,
       CASE WHEN DEPARTMENT_ID = 50 THEN coalesce(COMMISSION_PCT, 0.0) ELSE COMMISSION_PCT END AS COMMISSION_PCT,
       MANAGER_ID, DEPARTMENT_ID
FROM staff"""

STAGE_AND_PUBLISH_STAFF_CHANGES_SQL = f"""
WITH main AS (SELECT * FROM staff), staged AS ({UPDATE_DEPARTMENT_PAY_SQL})
SELECT *, 'added' AS change FROM (SELECT * FROM staged EXCEPT ALL SELECT * FROM main)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM main EXCEPT ALL SELECT * FROM staged)"""
