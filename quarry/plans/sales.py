"""Sales jobs over the invoice lines: report tables, purchases taken back, and a forecast per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.core import parse_timestamp
from quarry.operators.relational import attach_scalars
from quarry.operators.windows import running_max_before
from quarry.plans.customers import NOT_CANCELLED
from quarry.session import job_dir
from quarry.sources.files import write_parquet
from quarry.sources.tables import read_table


def usual_text(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Per ``key``, its most frequent ``text`` in upper case and without spaces at the ends; ties go to the smaller one.

    Texts that stand for a missing value don't compete. Rows are counted per text before a key's texts meet, so a key
    that holds most rows costs no more than its different texts.
    """
    known = F.upper(F.trim(text))
    counted = rows.select(key, F.when(~known.isin("", "NULL", "?"), known).alias(text)).groupBy(key, text).agg(F.count("*").alias("n"))
    best = F.min(F.when(F.col(text).isNotNull(), F.struct(-F.col("n"), F.col(text))))
    return counted.groupBy(key).agg(best[text].alias(text))


def build_sales_tables(invoices: DataFrame, root: str) -> DataFrame:
    """Writes a product, a customer and a line table below ``root`` and returns the lines with what they refer to.

    Raises ValueError if a stored line refers to a product or customer that its table lacks.
    """
    spark = invoices.sparkSession
    lines = invoices.select(F.col("InvoiceNo").alias("invoice_no"), parse_timestamp("InvoiceDate").alias("invoice_time"),
                            F.upper("StockCode").alias("product"), F.col("CustomerID").alias("customer_id"),
                            F.col("Quantity").alias("quantity"), F.col("UnitPrice").alias("unit_price"))
    described = invoices.select(F.upper("StockCode").alias("product"), F.col("Description").alias("description"))
    settled = invoices.where("CustomerID IS NOT NULL").select(
        F.col("CustomerID").alias("customer_id"), F.col("Country").alias("customer_country"))
    write_parquet(usual_text(described, "product", "description"), f"{root}/products")
    write_parquet(usual_text(settled, "customer_id", "customer_country"), f"{root}/customers")
    write_parquet(lines, f"{root}/lines")
    return sales_report(*[spark.read.parquet(f"{root}/{name}") for name in ("lines", "products", "customers")])


def sales_report(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line with its product's description and its customer's country; checks all references first."""
    for table, key in ((products, "product"), (customers, "customer_id")):
        missing = lines.where(F.col(key).isNotNull()).join(table, key, "left_anti").select(key).first()
        if missing:
            raise ValueError(f"a line refers to {key} {missing[0]}, which is not in its table")
    return lines.join(products, "product", "left").join(customers, "customer_id", "left").select(
        "invoice_no", "invoice_time", "product", "description", "customer_id", "customer_country", "quantity", "unit_price")


def returned_purchases(invoices: DataFrame) -> DataFrame:
    """For every product on a customer's cancellation, the last earlier invoice on which they bought it.

    An invoice's time is the latest readable one of its lines; invoices without a time are left out.
    """
    known = invoices.where("CustomerID IS NOT NULL")
    times = known.groupBy("InvoiceNo").agg(F.max(parse_timestamp("InvoiceDate")).alias("time")).where("time IS NOT NULL")
    lines = known.select(F.col("CustomerID").alias("customer_id"), F.upper("StockCode").alias("product"), "InvoiceNo", "Quantity")
    returned = lines.where(~F.expr(NOT_CANCELLED)).select(F.col("customer_id").alias("returner"), F.col("product").alias("taken_back")).distinct()
    concerned = lines.join(returned, (F.col("customer_id") == F.col("returner")) & F.col("product").eqNullSafe(F.col("taken_back")), "left_semi")
    units = concerned.groupBy("customer_id", "product", "InvoiceNo").agg(F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"))
    dated = units.join(times, "InvoiceNo").withColumn("micros", F.unix_micros("time")).withColumn("month", F.trunc("time", "month"))
    purchase = F.when(F.expr(NOT_CANCELLED), F.struct("time", "InvoiceNo", "units"))
    found = running_max_before(dated.withColumn("purchase", purchase), ["customer_id", "product"], "month", "micros", "purchase", "bought")
    return found.where(~F.expr(NOT_CANCELLED)).select(
        "customer_id", F.col("InvoiceNo").alias("cancellation_no"), "product", F.col("bought.InvoiceNo").alias("purchase_no"),
        F.date_diff("time", "bought.time").alias("days_kept"), (-F.col("units")).alias("returned_units"),
        F.col("bought.units").alias("bought_units"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def product_sales_forecast(invoices: DataFrame, fade: float = 0.9, past_months: int = 3) -> DataFrame:
    """Units of every product forecast for the coming month, and for the last ``past_months`` to judge forecasts by.

    A forecast is the mean of all earlier calendar months, in which each month weighs ``fade`` times as much as the one
    after it. Months without sales count as 0, so one large order moves a forecast little. Months are numbered, and a
    product sends each of its months once to every forecast that may use it: one aggregation gives all forecasts.
    """
    day = F.to_date(parse_timestamp("InvoiceDate"))
    monthly = invoices.where(NOT_CANCELLED).select(F.upper("StockCode").alias("product"), _month_number(day).alias("sold"), "Quantity").where(
        "sold IS NOT NULL").groupBy("product", "sold").agg(F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"))
    spanned = attach_scalars(monthly, [F.min("sold").alias("first"), F.max("sold").alias("last")])
    aimed = spanned.withColumn("aim", F.explode(F.sequence(F.col("last") - past_months + 1, F.col("last") + 1))).where("sold <= aim")
    earlier = F.col("sold") < F.col("aim")
    weight = F.pow(F.lit(fade), F.col("aim") - F.col("sold") - 1)
    weights = F.aggregate(F.sequence(F.lit(0), F.col("aim") - F.col("first") - 1), F.lit(0.0), lambda total, age: total + F.pow(F.lit(fade), age))
    summed = aimed.groupBy("product", "aim", "first", "last").agg(
        F.sum(F.when(earlier, F.col("units") * weight)).alias("weighted"),
        F.coalesce(F.sum(F.when(~earlier, F.col("units"))), F.lit(0)).alias("units")).where("weighted IS NOT NULL")
    return summed.select(F.make_date(F.floor(F.col("aim") / 12).cast("int"), F.col("aim") % 12 + 1, F.lit(1)).alias("month"), "product",
                         (F.col("weighted") / weights).alias("forecast"), F.when(F.col("aim") <= F.col("last"), F.col("units")).alias("units"))


# ----------------------------------------------------------------- jobs


def run_build_sales_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_sales_tables(read_table(spark, base_dir, "invoices"), job_dir(spark, "sales_tables"))


def run_returned_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return returned_purchases(read_table(spark, base_dir, "invoices"))


def run_product_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_sales_forecast(read_table(spark, base_dir, "invoices"))


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

BUILD_SALES_TABLES_SQL = """
WITH i AS (SELECT *, upper(StockCode) AS product, upper(trim(Description, ' ')) AS d, upper(trim(Country, ' ')) AS c FROM invoices),
p AS (SELECT product, d FROM i WHERE d NOT IN ('', 'NULL', '?') GROUP BY product, d
      QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, d) = 1),
k AS (SELECT CustomerID AS id, c FROM i WHERE CustomerID IS NOT NULL AND c NOT IN ('', 'NULL', '?') GROUP BY CustomerID, c
      QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, c) = 1)
SELECT InvoiceNo AS invoice_no, try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS invoice_time, i.product, p.d AS description,
       CustomerID AS customer_id, k.c AS customer_country, Quantity AS quantity, UnitPrice AS unit_price
FROM i LEFT JOIN p ON p.product = i.product LEFT JOIN k ON k.id = i.CustomerID"""

RETURNED_PURCHASES_SQL = """
WITH i AS (SELECT *, upper(StockCode) AS product, try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS t FROM invoices WHERE CustomerID IS NOT NULL),
t AS (SELECT InvoiceNo, max(t) AS t FROM i GROUP BY InvoiceNo HAVING max(t) IS NOT NULL),
u AS (SELECT CustomerID AS c, product, InvoiceNo AS no, t.t, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units
      FROM i JOIN t USING (InvoiceNo) GROUP BY ALL)
SELECT r.c AS customer_id, r.no AS cancellation_no, r.product, b.no AS purchase_no,
       CAST(CAST(r.t AS DATE) - CAST(b.t AS DATE) AS INTEGER) AS days_kept, -r.units AS returned_units, b.units AS bought_units
FROM u r LEFT JOIN u b ON b.c = r.c AND b.product = r.product AND b.t < r.t AND b.no NOT LIKE 'C%'
WHERE r.no LIKE 'C%' QUALIFY row_number() OVER (PARTITION BY r.c, r.no, r.product ORDER BY b.t DESC NULLS LAST, b.no DESC) = 1"""
