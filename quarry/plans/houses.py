"""House register jobs: residents, houses, yearly credentials, and their payments.

House ids arrive in either case; every comparison upper-cases them first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.core import MISSING_TOKENS, exact_total, recode, sentinel_to_null
from quarry.operators import tables
from quarry.operators.aggregates import column_vector_sum, observed_total
from quarry.operators.cleaning import drop_incomplete, lowercase_columns
from quarry.operators.graphs import connected_components
from quarry.operators.relational import exclusive_rows
from quarry.session import job_dir, unique_name
from quarry.sources.files import jdbc_refresh
from quarry.sources.tables import MONTHS, SCHEMAS, read_table, schema_of

# The sex codes of the resident list: exact text to code; anything else is unknown.
SEX_CODES = {"female": 0, "male": 1}


# ----------------------------------------------------------------- cleaning


def clean_residents(residents: DataFrame) -> DataFrame:
    """Residents with a user id: names upper-cased, sex coded 0/1, phone without spaces, email lower-cased."""
    return residents.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.upper("first_name").alias("first_name"),
        F.upper("last_name").alias("last_name"),
        recode(F.col("sex"), SEX_CODES).cast("int").alias("sex"),
        F.replace(F.col("cel"), F.lit(" "), F.lit("")).alias("cel"),
        F.lower("email").alias("email"),
    )


def resident_identities(residents: DataFrame) -> DataFrame:
    """Per user id, the person it belongs to (its smallest user id) and how many records that person has.

    Records belong together if they share user id, e-mail or phone, directly or through others. The shared values are
    the nodes of a graph and each record links its own values, so a phone number common to very many records costs one
    link for each of them and never a pair. Records without any of the three belong to nobody.
    """
    digits = F.regexp_replace("cel", "[^0-9]", "")
    email = F.lower(F.trim("email"))
    values = residents.select(F.array_compact(F.array(
        F.concat(F.lit("user "), F.col("user_id").cast("string")),
        F.when(email != "", F.concat(F.lit("mail "), email)),
        F.when(F.length(digits) >= 10, F.concat(F.lit("phone "), F.right(digits, F.lit(10)))))).alias("values"),
        "user_id").where("size(values) > 0")
    # Equal records are told apart by their number alone.
    records = values.groupBy("values", "user_id").agg(F.count("*").alias("records")).withColumn(
        "node", F.col("values")[0]).checkpoint()
    people = connected_components(records.select(F.col("node").alias("a"), F.explode("values").alias("b")))
    placed = records.join(people, "node", "left").select("user_id", "records", F.coalesce("root", "node").alias("root"))
    totals = placed.groupBy("root").agg(F.min("user_id").alias("person_id"), F.sum("records").alias("records"))
    return placed.where("user_id IS NOT NULL").select("user_id", "root").distinct().join(totals, "root").select(
        "user_id", "person_id", "records")


def clean_houses(houses: DataFrame) -> DataFrame:
    """House ids and street names upper-cased; other columns copied."""
    return houses.select(
        F.upper("house_id").alias("house_id"), "user_id", F.upper("street").alias("street"), "ext_num"
    )


def clean_house_credentials(credentials: DataFrame) -> DataFrame:
    """House id upper-cased; year and the twelve month flags copied."""
    return credentials.select(F.upper("house_id").alias("house_id"), "year", *MONTHS)


def sentinel_free(houses: DataFrame, token: str = "NULL") -> DataFrame:
    """Every text field exactly equal to ``token`` becomes NULL; ids stay text."""
    return houses.select(*[
        sentinel_to_null(F.col(f.name), token).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in houses.schema.fields
    ])


# ----------------------------------------------------------------- loading several tables


@dataclass(frozen=True)
class LoadSpec:
    """One table to load: its source frame, the columns to keep and the target table name."""

    source: str
    frame: DataFrame
    columns: Sequence[str]
    target: str


def load_tables(spark: SparkSession, specs: Sequence[LoadSpec], location: str,
                tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Loads every description: lower-case names, incomplete rows dropped, appended to its target.

    The number of appended rows is observed during the write itself (no second
    pass). Returns one row per description with the rows loaded.
    """
    report = []
    for spec in specs:
        rows = drop_incomplete(spec.frame.select(*spec.columns), spec.columns, tokens)
        rows = lowercase_columns(rows)
        observed, obs = observed_total(rows, F.count(F.lit(1)).alias("rows"), name=f"load_{spec.target}")
        tables.append_or_create(observed, spec.target, f"{location}/{spec.target}")
        report.append((spec.source, int(obs.get.get("rows", 0))))
    return spark.createDataFrame(report, "target string, rows_loaded bigint")


# ----------------------------------------------------------------- reconciliation


def unmatched_houses(houses: DataFrame, credentials: DataFrame) -> DataFrame:
    """Upper-cased house ids present in only one of the register and the credentials."""
    h = houses.select(F.upper("house_id").alias("house_id"))
    c = credentials.select(F.upper("house_id").alias("house_id"))
    return exclusive_rows(h, c, ["house_id"], "side", "houses", "house_credentials")


def paid_payments(payments: DataFrame) -> DataFrame:
    """Distinct whole payment rows with a pay id and house, whose status is PAID."""
    return payments.where(
        F.col("pay_id").isNotNull() & F.col("house_id").isNotNull() & (F.upper("status") == "PAID")
    ).distinct()


def resident_payment_totals(payments: DataFrame, houses: DataFrame) -> DataFrame:
    """Per owner: number and exact total amount of paid payments of their houses."""
    owners = houses.where(F.col("user_id").isNotNull()).select(
        F.upper("house_id").alias("house_key"), "user_id"
    ).distinct()
    paid = paid_payments(payments).select(F.upper("house_id").alias("house_key"), "amount")
    return paid.join(owners, "house_key").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("paid_payments"), exact_total("amount").alias("total_amount")
    )


def any_flag() -> list[Column]:
    """For every month, 1 if any row of a group flags it with 1, else 0; NULL flags count as 0."""
    return [F.max(F.coalesce(F.col(m) == 1, F.lit(False)).cast("int")).alias(m) for m in MONTHS]


def flagged_months(df: DataFrame) -> DataFrame:
    """Each (upper-cased house, year, month) that some row flags with 1, once.

    Rows shrink to one per house and year before their months are unfolded.
    """
    yearly = df.groupBy(F.upper("house_id").alias("house_id"), F.col("year").cast("int").alias("year")).agg(*any_flag())
    unfolded = F.inline(F.array(*[F.struct(F.lit(i + 1).alias("month"), F.col(m).alias("flag")) for i, m in enumerate(MONTHS)]))
    return yearly.select("house_id", "year", unfolded).where("flag = 1").select("house_id", "year", "month")


def unpaid_credential_months(credentials: DataFrame, payments: DataFrame) -> DataFrame:
    """Credentialed (house, year, month) triples that no paid payment covers."""
    held = flagged_months(credentials.where(F.col("year").isNotNull() & F.col("house_id").isNotNull()))
    paid = payments.where(
        F.col("pay_id").isNotNull() & F.col("house_id").isNotNull() & (F.upper("status") == "PAID")
    )
    covered = flagged_months(paid)
    return held.join(covered, ["house_id", "year", "month"], "left_anti")


def house_statements(credentials: DataFrame, payments: DataFrame) -> DataFrame:
    """Per house and year: months due, those still owed, those paid twice, and the payments with their sum.

    Rows of one payment, house and year are one payment, which covers every month that any of them flags. Both sides
    shrink to one row per house and year before they meet, with the months side by side.
    """
    key = [F.upper("house_id").alias("house_id"), F.col("year").cast("bigint").alias("year")]
    due = credentials.where("house_id IS NOT NULL AND year IS NOT NULL").groupBy(*key).agg(*any_flag()).select(
        "house_id", "year", F.array(*MONTHS).alias("due")).where(F.array_contains("due", 1))
    paid = payments.where("pay_id IS NOT NULL AND house_id IS NOT NULL AND year IS NOT NULL AND upper(status) = 'PAID'").groupBy(
        "pay_id", *key).agg(*any_flag(), F.max(F.when(~F.isnan("amount"), F.col("amount"))).alias("amount"))
    covered = paid.groupBy("house_id", "year").agg(
        F.array(*[F.sum(m) for m in MONTHS]).alias("covered"), F.count("*").alias("payments"), exact_total("amount").alias("amount_paid"))

    def months(rule):
        return F.filter(F.sequence(F.lit(1), F.lit(12)), rule)

    def at(name, month):
        return F.coalesce(F.get(name, month - 1), F.lit(0))

    return due.join(covered, ["house_id", "year"], "full").select(
        "house_id", "year", F.size(months(lambda m: at("due", m) == 1)).alias("months_due"),
        months(lambda m: (at("due", m) == 1) & (at("covered", m) == 0)).alias("owed"),
        months(lambda m: at("covered", m) > 1).alias("paid_twice"),
        F.coalesce("payments", F.lit(0)).alias("payments"), "amount_paid")


def credential_month_totals(credentials: DataFrame, initial: Sequence[int] | None = None) -> DataFrame:
    """Per year, the starting vector plus the element-wise sum of the twelve month flags."""
    return column_vector_sum(credentials, ["year"], MONTHS, initial, out_col="month_totals")


# ----------------------------------------------------------------- jobs


def run_clean_residents(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_residents(read_table(spark, base_dir, "residents"))


def run_resident_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    return resident_identities(read_table(spark, base_dir, "residents"))


def run_clean_houses(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_houses(read_table(spark, base_dir, "houses"))


def run_clean_house_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_house_credentials(read_table(spark, base_dir, "house_credentials"))


def run_load_house_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads residents, houses and credentials, each with all its columns, into its own table."""
    specs = [
        LoadSpec(name, read_table(spark, base_dir, name), SCHEMAS[name].fieldNames(), unique_name(name))
        for name in ("residents", "houses", "house_credentials")
    ]
    return load_tables(spark, specs, job_dir(spark, "house_tables"))


def run_unmatched_houses(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_houses(read_table(spark, base_dir, "houses"), read_table(spark, base_dir, "house_credentials"))


def run_resident_payment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return resident_payment_totals(read_table(spark, base_dir, "payments"), read_table(spark, base_dir, "houses"))


def run_unpaid_credential_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return unpaid_credential_months(read_table(spark, base_dir, "house_credentials"),
                                    read_table(spark, base_dir, "payments"))


def run_house_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_statements(read_table(spark, base_dir, "house_credentials"), read_table(spark, base_dir, "payments"))


def run_credential_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return credential_month_totals(read_table(spark, base_dir, "house_credentials"))


HOUSE_REGISTER_SCHEMA = "house_id STRING, user_id BIGINT, street STRING, ext_num INT"


def refresh_house_register_jdbc(houses: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Reloads the register into a relational database table: truncate (definition kept), insert in batches of 500."""
    jdbc_refresh(sentinel_free(houses), url, table, properties=properties)


def refresh_house_register(spark: SparkSession, houses: DataFrame, table: str, location: str) -> DataFrame:
    """Reloads the register into a catalog table in full, keeping its definition.

    The table is created with its declared columns when absent; otherwise its
    rows are replaced by writing a new version and repointing the table, so
    readers never see it half loaded and a second run gives the same rows.
    """
    tables.create_table(spark, table, schema_of(HOUSE_REGISTER_SCHEMA), location)
    tables.rewrite_table(spark, table, sentinel_free(houses).select(*schema_of(HOUSE_REGISTER_SCHEMA).fieldNames()))
    return tables.read_table(spark, table)


def run_refresh_house_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the register twice into the same table (a scheduled re-run) and returns the table."""
    table = unique_name("house_register")
    location = job_dir(spark, "house_register")
    houses = read_table(spark, base_dir, "houses")
    refresh_house_register(spark, houses, table, location)
    return refresh_house_register(spark, houses, table, location)


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

_TOKENS = "('', 'NULL', 'NA', 'N/A', 'NaN')"

CLEAN_RESIDENTS_SQL = """
SELECT user_id, upper(first_name) AS first_name, upper(last_name) AS last_name,
       CAST(CASE WHEN sex = 'female' THEN 0 WHEN sex = 'male' THEN 1 END AS INTEGER) AS sex,
       replace(cel, ' ', '') AS cel, lower(email) AS email
FROM residents WHERE user_id IS NOT NULL"""

CLEAN_HOUSES_SQL = """
SELECT upper(house_id) AS house_id, user_id, upper(street) AS street, ext_num FROM houses"""

CLEAN_HOUSE_CREDENTIALS_SQL = f"""
SELECT upper(house_id) AS house_id, year, {', '.join(MONTHS)} FROM house_credentials"""


def _complete_sql(name: str) -> str:
    conds = []
    for f in SCHEMAS[name].fields:
        if f.dataType.simpleString() == "string":
            conds.append(f"({f.name} IS NOT NULL AND {f.name} NOT IN {_TOKENS})")
        else:
            conds.append(f"{f.name} IS NOT NULL")
    return f"SELECT '{name}' AS target, CAST(COUNT(*) AS BIGINT) AS rows_loaded FROM {name} WHERE {' AND '.join(conds)}"


LOAD_HOUSE_TABLES_SQL = "\nUNION ALL\n".join(_complete_sql(n) for n in ("residents", "houses", "house_credentials"))

UNMATCHED_HOUSES_SQL = """
WITH h AS (SELECT DISTINCT upper(house_id) AS id FROM houses WHERE house_id IS NOT NULL),
c AS (SELECT DISTINCT upper(house_id) AS id FROM house_credentials WHERE house_id IS NOT NULL)
SELECT id AS house_id, 'houses' AS side FROM h WHERE id NOT IN (SELECT id FROM c)
UNION ALL
SELECT id AS house_id, 'house_credentials' AS side FROM c WHERE id NOT IN (SELECT id FROM h)"""

RESIDENT_PAYMENT_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments
           WHERE pay_id IS NOT NULL AND house_id IS NOT NULL AND upper(status) = 'PAID'),
o AS (SELECT DISTINCT upper(house_id) AS h, user_id FROM houses WHERE user_id IS NOT NULL)
SELECT o.user_id, COUNT(*) AS paid_payments,
       CAST(SUM(CAST(p.amount AS DECIMAL(18,6))) AS DOUBLE) AS total_amount
FROM p JOIN o ON upper(p.house_id) = o.h GROUP BY o.user_id"""

_UNPIVOT_MONTHS = ", ".join(MONTHS)

UNPAID_CREDENTIAL_MONTHS_SQL = f"""
WITH c AS (
  SELECT DISTINCT upper(house_id) AS house_id, CAST(year AS INTEGER) AS year, CAST(substr(mon, 2) AS INTEGER) AS month
  FROM (UNPIVOT (SELECT * FROM house_credentials WHERE year IS NOT NULL AND house_id IS NOT NULL)
        ON {_UNPIVOT_MONTHS} INTO NAME mon VALUE flag)
  WHERE flag = 1),
p AS (
  SELECT DISTINCT upper(house_id) AS house_id, CAST(year AS INTEGER) AS year, CAST(substr(mon, 2) AS INTEGER) AS month
  FROM (UNPIVOT (SELECT * FROM payments WHERE pay_id IS NOT NULL AND house_id IS NOT NULL AND upper(status) = 'PAID')
        ON {_UNPIVOT_MONTHS} INTO NAME mon VALUE flag)
  WHERE flag = 1)
SELECT * FROM c EXCEPT SELECT * FROM p"""

CREDENTIAL_MONTH_TOTALS_SQL = f"""
SELECT year, [{', '.join(f'CAST(coalesce(sum({m}), 0) AS BIGINT)' for m in MONTHS)}] AS month_totals
FROM house_credentials GROUP BY year"""

REFRESH_HOUSE_REGISTER_SQL = """
SELECT CASE WHEN house_id = 'NULL' THEN NULL ELSE house_id END AS house_id, user_id,
       CASE WHEN street = 'NULL' THEN NULL ELSE street END AS street, ext_num
FROM houses"""

HOUSE_STATEMENTS_SQL = f"""
WITH c AS (SELECT upper(house_id) AS house_id, CAST(year AS BIGINT) AS year, {', '.join(f'max(({m} IS NOT DISTINCT FROM 1)::INT) AS {m}' for m in MONTHS)}
           FROM house_credentials WHERE house_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
p AS (SELECT pay_id, upper(house_id) AS house_id, year, {', '.join(f'max(({m} IS NOT DISTINCT FROM 1)::INT) AS {m}' for m in MONTHS)},
             max(amount) FILTER (WHERE NOT isnan(amount)) AS amount
      FROM payments WHERE pay_id IS NOT NULL AND house_id IS NOT NULL AND year IS NOT NULL AND upper(status) = 'PAID' GROUP BY 1, 2, 3),
s AS (SELECT house_id, year, [{', '.join(f'sum({m})' for m in MONTHS)}] AS k, count(*) AS n,
             CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) AS a FROM p GROUP BY ALL),
d AS (SELECT house_id, year, [{', '.join(MONTHS)}] AS d FROM c WHERE 1 IN ({', '.join(MONTHS)}))
SELECT house_id, year, len(list_filter(range(1, 13), lambda m: d[m] = 1))::INT AS months_due,
       list_filter(range(1, 13), lambda m: d[m] = 1 AND coalesce(k[m], 0) = 0)::INT[] AS owed,
       list_filter(range(1, 13), lambda m: k[m] > 1)::INT[] AS paid_twice, coalesce(n, 0) AS payments, a AS amount_paid
FROM d FULL JOIN s USING (house_id, year)"""
