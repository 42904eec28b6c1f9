"""Retail invoice jobs: loading, validation, gain reports, revenue shares, table maintenance.

Raw invoice lines arrive in the export's CamelCase layout. ``load_invoices``
turns them into the relational ``invoices`` table (six typed, lower-case
columns); the reports read that loaded form.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.core import (
    MISSING_TOKENS,
    exact_mean,
    integer_mean,
    is_missing_text,
    parse_timestamp,
    date_weekday_in_zone,
)
from quarry.operators import tables
from quarry.operators.aggregates import count_distinct_with_null, share_of_total
from quarry.operators.cleaning import Rule, enforce_contract, max_length_rule, missing_rule
from quarry.session import job_dir, unique_name
from quarry.sources.tables import read_table, schema_of

INVOICE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Longest text the relational table accepts in its VARCHAR(50) columns.
MAX_TEXT_LENGTH = 50


# ----------------------------------------------------------------- loading


def load_invoices(raw: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """The six loaded columns, lower-case names, calendar dates, incomplete rows dropped.

    A text equal to a missing-value token counts as missing, and an
    ``InvoiceDate`` that is not ``YYYY-MM-DD HH:MM:SS`` counts as missing.
    """
    parsed = parse_timestamp(F.col("InvoiceDate"), INVOICE_DATE_FORMAT)
    complete = (
        ~is_missing_text(F.col("StockCode"), missing_tokens)
        & F.col("Quantity").isNotNull()
        & parsed.isNotNull()
        & F.col("UnitPrice").isNotNull()
        & F.col("CustomerID").isNotNull()
        & ~is_missing_text(F.col("Country"), missing_tokens)
    )
    return raw.where(complete).select(
        F.col("StockCode").alias("stockcode"),
        F.col("Quantity").alias("quantity"),
        F.to_date(parsed).alias("invoicedate"),
        F.col("UnitPrice").alias("unitprice"),
        F.col("CustomerID").alias("customerid"),
        F.col("Country").alias("country"),
    )


def reload_days(delivery: DataFrame, table: str) -> None:
    """Makes ``table`` (partitioned by ``invoicedate``) hold the delivered rows on every day they touch.

    Other days stay as they are, so a repeated run changes nothing. The delivery is stored in a work table first: it
    is parsed once, and a delivery that can't be read leaves the loaded table untouched.
    """
    with tables.work_table(delivery, "delivered_invoices") as work:
        tables.overwrite_partitions(delivery.sparkSession.table(work), table)


def raw_lines_between(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Raw lines whose date text can fall on a day of ``[start, end]``, filtered at the Parquet scan.

    A parseable ``InvoiceDate`` is fixed-width ``YYYY-MM-DD HH:MM:SS`` text, so
    its text order is its time order and the bounds are plain string
    comparisons, which the scan evaluates on row-group statistics. Rows outside
    are dropped early; the exact date test still happens after parsing.
    """
    upper = (end + dt.timedelta(days=1)).isoformat()
    return raw.where((F.col("InvoiceDate") >= F.lit(start.isoformat())) & (F.col("InvoiceDate") < F.lit(upper)))


def quarantine_invoice_rows(raw: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Every raw line with ``valid`` and the ordered list of rules it breaks."""
    date_missing = is_missing_text(F.col("InvoiceDate"), missing_tokens)
    rules = [
        missing_rule("StockCode", missing_tokens),
        missing_rule("Quantity", text=False),
        Rule("invoicedate:missing", date_missing),
        Rule("invoicedate:unparseable", ~date_missing & parse_timestamp(F.col("InvoiceDate"), INVOICE_DATE_FORMAT).isNull()),
        missing_rule("UnitPrice", text=False),
        missing_rule("CustomerID", text=False),
        missing_rule("Country", missing_tokens),
        max_length_rule("StockCode", MAX_TEXT_LENGTH),
        max_length_rule("Country", MAX_TEXT_LENGTH),
    ]
    return enforce_contract(raw, rules).select(*raw.columns, "valid", "reasons")


# ----------------------------------------------------------------- reports


def gain_report(loaded: DataFrame) -> DataFrame:
    """Per stock code and country: mean price, mean quantity and their product ``gain``.

    ``gain`` is the product of the two means, not the mean revenue. Means come
    from exact fixed-point sums, so the report does not depend on row order.
    """
    return (
        loaded.groupBy("stockcode", "country")
        .agg(exact_mean("unitprice").alias("avg_unit_price"), integer_mean("quantity").alias("avg_quantity"))
        .withColumn("gain", F.col("avg_unit_price") * F.col("avg_quantity"))
    )


def daily_gain_report(loaded: DataFrame, day: dt.date) -> DataFrame:
    """The gain report of one calendar day, tagged with ``report_date``."""
    rows = loaded.where(F.col("invoicedate") == F.lit(day))
    return gain_report(rows).select(F.lit(day).alias("report_date"), "*")


def reported_dates(date_col: str, zone: str, weekday: int | None) -> Column:
    """True for dates whose midnight UTC falls on ``weekday`` (Monday = 0) in ``zone``."""
    if weekday is None:
        return F.lit(True)
    return date_weekday_in_zone(F.col(date_col), zone) == weekday


def backfill_gain_reports(loaded: DataFrame, start: dt.date, end: dt.date, zone: str = "Europe/London",
                          weekday: int | None = 0) -> DataFrame:
    """Daily gain reports for every reported date of ``[start, end]``, computed in one job.

    One aggregation grouped by date replaces one job per date.
    """
    rows = loaded.where(F.col("invoicedate").between(F.lit(start), F.lit(end)))
    rows = rows.where(reported_dates("invoicedate", zone, weekday))
    return (
        rows.groupBy(F.col("invoicedate").alias("report_date"), "stockcode", "country")
        .agg(exact_mean("unitprice").alias("avg_unit_price"), integer_mean("quantity").alias("avg_quantity"))
        .withColumn("gain", F.col("avg_unit_price") * F.col("avg_quantity"))
    )


def revenue_share_by_country(loaded: DataFrame) -> DataFrame:
    """Revenue per country and its percentage of all revenue, to two decimals."""
    per_country = loaded.groupBy("country").agg(_revenue().alias("revenue"))
    return share_of_total(per_country, "revenue")


def monthly_revenue_share(loaded: DataFrame, year: int) -> DataFrame:
    """Revenue per calendar month of ``year`` and each month's percentage of the year."""
    rows = loaded.where(F.year("invoicedate") == year)
    per_month = rows.groupBy(F.month("invoicedate").alias("month")).agg(_revenue().alias("revenue"))
    return share_of_total(per_month, "revenue")


def _revenue():
    """Exact revenue: sum of quantity times unit price in fixed point (a decimal)."""
    line = F.col("quantity").cast("decimal(10,0)") * F.col("unitprice").cast("decimal(26,12)")
    return F.sum(line)


def cancellation_rate(raw: DataFrame) -> DataFrame:
    """Per country and invoice month: lines, cancelled lines (invoice number starting with C) and their share.

    Lines whose date does not parse carry no month and are left out; the share
    is rounded half away from zero to two decimals.
    """
    month = F.trunc(F.to_date(parse_timestamp(F.col("InvoiceDate"), INVOICE_DATE_FORMAT)), "month")
    rows = raw.select(F.col("Country").alias("country"), month.alias("month"),
                      F.startswith(F.col("InvoiceNo"), F.lit("C")).alias("cancelled"))
    counts = rows.where(F.col("month").isNotNull()).groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.coalesce("cancelled", F.lit(False))).alias("cancelled_lines")
    )
    return counts.withColumn(
        "cancel_pct", F.round(F.col("cancelled_lines").cast("double") / F.col("lines").cast("double") * 100, 2)
    )


def distinct_customers_by_country(raw: DataFrame) -> DataFrame:
    """Exact distinct customer ids per country; a missing id counts as one value."""
    return raw.groupBy(F.col("Country").alias("country")).agg(
        count_distinct_with_null("CustomerID").cast("bigint").alias("customers")
    )


# Log2 of the HyperLogLog register count: 2^14 registers, about 0.8% relative error.
SKETCH_LG_K = 14


def customer_sketches(raw: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of known customer ids per country and invoice day.

    Stored once per day, these let dashboards count distinct customers over any
    span of days by merging sketches instead of rescanning the history. Lines
    whose date does not parse are kept under a NULL day.
    """
    day = F.to_date(parse_timestamp(F.col("InvoiceDate"), INVOICE_DATE_FORMAT))
    return raw.groupBy(F.col("Country").alias("country"), day.alias("day")).agg(
        F.hll_sketch_agg(F.col("CustomerID"), lg_k).alias("sketch")
    )


def customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Distinct-customer estimate per country from stored sketches (0 when no known customer)."""
    return sketches.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("bigint").alias("customers")
    )


def approx_customers_by_country(raw: DataFrame) -> DataFrame:
    """Approximate distinct known customers per country, from one sketch per country."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("CustomerID"), SKETCH_LG_K))
    return raw.groupBy(F.col("Country").alias("country")).agg(
        F.coalesce(estimate, F.lit(0)).cast("bigint").alias("customers"))


def delete_returned_lines(raw: DataFrame) -> DataFrame:
    """Invoice lines without a negative quantity; unknown quantities stay."""
    return tables.delete_rows(raw, F.col("Quantity") < 0)


def with_invoice_month(loaded: DataFrame) -> DataFrame:
    """Adds ``invoice_month``, the first day of the month of ``invoicedate``."""
    return loaded.withColumn("invoice_month", F.trunc("invoicedate", "month"))


def sample_invoice_lines(raw: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each line, each repeat separately, kept with probability ``fraction``.

    A line's place in its file decides, so the same files and seed give the same lines however the scan
    is split. ``raw`` must be read from files.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1_000_000_007))
    return raw.where(drawn < int(fraction * 1_000_000_007))


def report_versions(spark: SparkSession, table: str, dataset: str = "gain_report") -> DataFrame:
    """The reports that ``table`` holds, one row per report date, taken from the catalog without reading any report."""
    dates = [(dataset, dt.date.fromisoformat(value)) for value in tables.partition_values(spark, table, "report_date")]
    return spark.createDataFrame(dates, schema_of("dataset STRING, version_date DATE"))


def expired_report_versions(spark: SparkSession, table: str, today: dt.date, max_age_days: int = 90, keep: int = 50) -> DataFrame:
    """Reports stored in ``table`` that are older than ``max_age_days`` and outside the newest ``keep``."""
    cutoff = today - dt.timedelta(days=max_age_days)
    return tables.expired_versions(report_versions(spark, table), "dataset", "version_date", cutoff, keep)


def pruned_reader(spark: SparkSession, table: str, start: dt.date, end: dt.date) -> DataFrame:
    """Loaded invoices between two dates from the month-partitioned table, reading only those months."""
    df = spark.table(table)
    return df.where(
        F.col("invoice_month").between(F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"))
        & F.col("invoicedate").between(F.lit(start), F.lit(end))
    )


# ----------------------------------------------------------------- jobs over a folder of raw tables


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoices")


def run_load_invoices(spark: SparkSession, base_dir: str, table: str | None = None,
                      location: str | None = None) -> DataFrame:
    """Appends the loadable raw lines to the invoices table (created when absent); returns the table."""
    table = table or unique_name("invoices")
    location = location or job_dir(spark, "invoices")
    tables.append_or_create(load_invoices(_raw(spark, base_dir)), table, location)
    return tables.read_table(spark, table)


def run_reload_invoice_days(spark: SparkSession, base_dir: str, table: str | None = None, year: int = 2025) -> DataFrame:
    """Loads all lines day by day, then delivers one year again; returns the table, in which nothing is doubled."""
    table = table or unique_name("invoices_by_day")
    lines = load_invoices(_raw(spark, base_dir))
    tables.create_table(spark, table, lines.schema, job_dir(spark, table), partition_by=["invoicedate"])
    reload_days(lines, table)
    again = raw_lines_between(_raw(spark, base_dir), dt.date(year, 1, 1), dt.date(year, 12, 31))
    reload_days(load_invoices(again), table)
    return tables.read_table(spark, table)


def run_gain_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the gain report of all loaded lines as a new table and returns it, highest gain first."""
    name = unique_name("gain_report")
    tables.create_table_as(gain_report(load_invoices(_raw(spark, base_dir))), name, job_dir(spark, "gain_report"))
    return tables.read_table(spark, name).orderBy(F.col("gain").desc())


def _report_table(spark: SparkSession, label: str) -> str:
    name = unique_name(label)
    schema = "report_date DATE, stockcode STRING, country STRING, avg_unit_price DOUBLE, avg_quantity DOUBLE, gain DOUBLE"
    tables.create_table(spark, name, schema_of(schema), job_dir(spark, label), partition_by=["report_date"])
    return name


def run_daily_gain_report(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2025, 3, 3),
                          table: str | None = None) -> DataFrame:
    """Writes one day's gain report into that day's partition, replacing only it; returns that day."""
    table = table or _report_table(spark, "daily_gain_report")
    report = daily_gain_report(load_invoices(raw_lines_between(_raw(spark, base_dir), day, day)), day)
    tables.replace_partition_range(report, table, "report_date", day, day)
    return tables.read_table(spark, table).where(F.col("report_date") == F.lit(day))


def run_backfill_gain_reports(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2024, 1, 1),
                              end: dt.date = dt.date(2025, 12, 31), zone: str = "Europe/London",
                              table: str | None = None) -> DataFrame:
    """Writes the reported dates of a range, each into its own partition; returns the range."""
    table = table or _report_table(spark, "gain_backfill")
    report = backfill_gain_reports(load_invoices(raw_lines_between(_raw(spark, base_dir), start, end)), start, end, zone)
    tables.replace_partition_range(report, table, "report_date", start, end)
    return tables.read_table(spark, table).where(F.col("report_date").between(F.lit(start), F.lit(end)))


def run_quarantine_invoice_rows(spark: SparkSession, base_dir: str, clean_table: str | None = None,
                                quarantine_table: str | None = None) -> DataFrame:
    """Appends valid lines to the clean table and rejected ones, with reasons, to the quarantine table.

    Returns the rows of both tables.
    """
    clean_table = clean_table or unique_name("clean_invoice_lines")
    quarantine_table = quarantine_table or unique_name("rejected_invoice_lines")
    checked = quarantine_invoice_rows(_raw(spark, base_dir))
    for table, rows in ((clean_table, checked.where("valid")), (quarantine_table, checked.where("not valid"))):
        tables.append_or_create(rows, table, job_dir(spark, table))
    return tables.read_table(spark, clean_table).unionByName(tables.read_table(spark, quarantine_table))


def run_revenue_share_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_share_by_country(load_invoices(_raw(spark, base_dir)))


def run_monthly_revenue_share(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    raw = raw_lines_between(_raw(spark, base_dir), dt.date(year, 1, 1), dt.date(year, 12, 31))
    return monthly_revenue_share(load_invoices(raw), year)


def run_invoice_cancellation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return cancellation_rate(_raw(spark, base_dir))


def run_distinct_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_customers_by_country(_raw(spark, base_dir))


def run_approx_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_customers_by_country(_raw(spark, base_dir))


def run_sample_invoice_lines(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return sample_invoice_lines(_raw(spark, base_dir), fraction, seed)


def run_partition_invoices_by_month(spark: SparkSession, base_dir: str, table: str | None = None,
                                    location: str | None = None) -> DataFrame:
    """Creates the month-partitioned loaded table when absent, one writing task per month."""
    table = table or unique_name("invoices_by_month")
    location = location or job_dir(spark, "invoices_by_month")
    rows = with_invoice_month(load_invoices(_raw(spark, base_dir)))
    tables.create_table_as(rows, table, location, partition_by=["invoice_month"], one_task_per_partition=True)
    return tables.read_table(spark, table)


def store_raw_invoices(spark: SparkSession, raw: DataFrame, table: str | None = None) -> str:
    """Stores raw invoice lines as a catalog table (the table the maintenance jobs change)."""
    table = table or unique_name("invoice_lines")
    tables.create_table_as(raw, table, job_dir(spark, "invoice_lines"), if_not_exists=False)
    return table


def delete_returned_lines_from_table(spark: SparkSession, table: str) -> DataFrame:
    """Rewrites the stored invoice table without lines of negative quantity; returns the new table."""
    current = tables.read_table(spark, table)
    tables.rewrite_table(spark, table, delete_returned_lines(current))
    return tables.read_table(spark, table)


def run_delete_returned_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    table = store_raw_invoices(spark, _raw(spark, base_dir))
    return delete_returned_lines_from_table(spark, table)


def compact_invoice_table(spark: SparkSession, table: str, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrites the invoice table as fewer, larger files sorted by date then stock code."""
    tables.compact_table(spark, table, ["InvoiceDate", "StockCode"], target_file_bytes)
    return tables.read_table(spark, table)


def orphan_invoice_files(spark: SparkSession, table: str) -> DataFrame:
    """Dry run: data files in the invoice table's folder that the table no longer refers to."""
    return tables.orphan_files(spark, tables.table_root(spark, table), [table])


def run_orphan_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the raw lines, deletes returned lines (a rewrite), then lists the files left behind."""
    table = store_raw_invoices(spark, _raw(spark, base_dir))
    delete_returned_lines_from_table(spark, table)
    return orphan_invoice_files(spark, table)


def run_expired_report_versions(spark: SparkSession, base_dir: str, today: dt.date = dt.date(2026, 1, 1),
                                table: str | None = None) -> DataFrame:
    """Stores the weekly gain reports, unless ``table`` already holds reports, and lists those that may be removed."""
    if table is None:
        table = _report_table(spark, "gain_reports")
        run_backfill_gain_reports(spark, base_dir, table=table)
    return expired_report_versions(spark, table, today)


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

# The loaded invoice rows, as a common table expression over the raw ``invoices`` view.
LOADED_INVOICES_CTE = """
loaded AS (
  SELECT StockCode AS stockcode, Quantity AS quantity,
         CAST(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS DATE) AS invoicedate,
         UnitPrice AS unitprice, CustomerID AS customerid, Country AS country
  FROM invoices
  WHERE StockCode IS NOT NULL AND StockCode NOT IN ('', 'NULL', 'NA', 'N/A', 'NaN')
    AND Quantity IS NOT NULL
    AND try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND UnitPrice IS NOT NULL AND CustomerID IS NOT NULL
    AND Country IS NOT NULL AND Country NOT IN ('', 'NULL', 'NA', 'N/A', 'NaN')
)"""

LOAD_INVOICES_SQL = "WITH " + LOADED_INVOICES_CTE + "\nSELECT * FROM loaded"

RELOAD_INVOICE_DAYS_SQL = LOAD_INVOICES_SQL

GAIN_REPORT_SQL = "WITH " + LOADED_INVOICES_CTE + """
SELECT stockcode, country,
       CAST(SUM(CAST(unitprice AS DECIMAL(18,6))) AS DOUBLE) / COUNT(unitprice) AS avg_unit_price,
       CAST(SUM(quantity) AS DOUBLE) / COUNT(quantity) AS avg_quantity,
       (CAST(SUM(CAST(unitprice AS DECIMAL(18,6))) AS DOUBLE) / COUNT(unitprice))
         * (CAST(SUM(quantity) AS DOUBLE) / COUNT(quantity)) AS gain
FROM loaded GROUP BY stockcode, country"""

DAILY_GAIN_REPORT_SQL = "WITH " + LOADED_INVOICES_CTE + """
SELECT DATE '2025-03-03' AS report_date, stockcode, country,
       CAST(SUM(CAST(unitprice AS DECIMAL(18,6))) AS DOUBLE) / COUNT(unitprice) AS avg_unit_price,
       CAST(SUM(quantity) AS DOUBLE) / COUNT(quantity) AS avg_quantity,
       (CAST(SUM(CAST(unitprice AS DECIMAL(18,6))) AS DOUBLE) / COUNT(unitprice))
         * (CAST(SUM(quantity) AS DOUBLE) / COUNT(quantity)) AS gain
FROM loaded WHERE invoicedate = DATE '2025-03-03' GROUP BY stockcode, country"""

BACKFILL_GAIN_REPORTS_SQL = "WITH " + LOADED_INVOICES_CTE + """
SELECT invoicedate AS report_date, stockcode, country,
       CAST(SUM(CAST(unitprice AS DECIMAL(18,6))) AS DOUBLE) / COUNT(unitprice) AS avg_unit_price,
       CAST(SUM(quantity) AS DOUBLE) / COUNT(quantity) AS avg_quantity,
       (CAST(SUM(CAST(unitprice AS DECIMAL(18,6))) AS DOUBLE) / COUNT(unitprice))
         * (CAST(SUM(quantity) AS DOUBLE) / COUNT(quantity)) AS gain
FROM loaded
WHERE invoicedate BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
  AND isodow(timezone('Europe/London', CAST(invoicedate AS TIMESTAMP) AT TIME ZONE 'UTC')) = 1
GROUP BY invoicedate, stockcode, country"""

QUARANTINE_INVOICE_ROWS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       len(reasons) = 0 AS valid, reasons FROM (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
    list_filter([
      CASE WHEN StockCode IS NULL OR StockCode IN ('', 'NULL', 'NA', 'N/A', 'NaN') THEN 'stockcode:missing' END,
      CASE WHEN Quantity IS NULL THEN 'quantity:missing' END,
      CASE WHEN InvoiceDate IS NULL OR InvoiceDate IN ('', 'NULL', 'NA', 'N/A', 'NaN') THEN 'invoicedate:missing' END,
      CASE WHEN NOT (InvoiceDate IS NULL OR InvoiceDate IN ('', 'NULL', 'NA', 'N/A', 'NaN'))
            AND try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'invoicedate:unparseable' END,
      CASE WHEN UnitPrice IS NULL THEN 'unitprice:missing' END,
      CASE WHEN CustomerID IS NULL THEN 'customerid:missing' END,
      CASE WHEN Country IS NULL OR Country IN ('', 'NULL', 'NA', 'N/A', 'NaN') THEN 'country:missing' END,
      CASE WHEN length(StockCode) > 50 THEN 'stockcode:too_long' END,
      CASE WHEN length(Country) > 50 THEN 'country:too_long' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM invoices)"""

REVENUE_SHARE_BY_COUNTRY_SQL = "WITH " + LOADED_INVOICES_CTE + """,
per AS (SELECT country, SUM(CAST(quantity AS DECIMAL(10,0)) * CAST(unitprice AS DECIMAL(18,6))) AS revenue
        FROM loaded GROUP BY country),
tot AS (SELECT SUM(revenue) AS total FROM per)
SELECT country, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN total <> 0 THEN CAST(round(CAST(CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) END AS share_pct
FROM per, tot"""

MONTHLY_REVENUE_SHARE_SQL = "WITH " + LOADED_INVOICES_CTE + """,
per AS (SELECT CAST(month(invoicedate) AS INTEGER) AS month,
               SUM(CAST(quantity AS DECIMAL(10,0)) * CAST(unitprice AS DECIMAL(18,6))) AS revenue
        FROM loaded WHERE year(invoicedate) = 2025 GROUP BY 1),
tot AS (SELECT SUM(revenue) AS total FROM per)
SELECT month, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN total <> 0 THEN CAST(round(CAST(CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) END AS share_pct
FROM per, tot"""

DISTINCT_CUSTOMERS_BY_COUNTRY_SQL = """
SELECT Country AS country,
       CAST(COUNT(DISTINCT CustomerID) + MAX(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS customers
FROM invoices GROUP BY Country"""

DELETE_RETURNED_LINES_SQL = """
SELECT * FROM invoices WHERE NOT coalesce(Quantity < 0, false)"""

PARTITION_INVOICES_BY_MONTH_SQL = "WITH " + LOADED_INVOICES_CTE + """
SELECT *, CAST(date_trunc('month', invoicedate) AS DATE) AS invoice_month FROM loaded"""

COMPACT_INVOICE_FILES_SQL = "SELECT * FROM invoices"

INVOICE_CANCELLATION_RATE_SQL = """
WITH r AS (SELECT Country AS country,
                  CAST(date_trunc('month', try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
                  starts_with(InvoiceNo, 'C') AS cancelled
           FROM invoices),
c AS (SELECT country, month, COUNT(*) AS lines, COUNT(*) FILTER (WHERE cancelled) AS cancelled_lines
      FROM r WHERE month IS NOT NULL GROUP BY country, month)
SELECT country, month, lines, cancelled_lines,
       CAST(round(CAST(CAST(cancelled_lines AS DOUBLE) / CAST(lines AS DOUBLE) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE)
         AS cancel_pct
FROM c"""

EXPIRED_REPORT_VERSIONS_SQL = f"""
WITH versions AS (SELECT DISTINCT 'gain_report' AS dataset, report_date AS version_date FROM ({BACKFILL_GAIN_REPORTS_SQL})),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY dataset ORDER BY version_date DESC) AS INTEGER) AS newest_rank
           FROM versions)
SELECT dataset, version_date, newest_rank FROM ranked
WHERE newest_rank > 50 AND version_date < DATE '2026-01-01' - INTERVAL 90 DAY"""
