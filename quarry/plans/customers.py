"""Customer jobs over the invoice lines: segments, retention, and products bought together.

Cancellations, whose invoice numbers start with a capital C, are no purchases, and neither are lines without a
readable date where the date matters.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.core import parse_timestamp
from quarry.operators.relational import attach_scalars
from quarry.session import shared_root
from quarry.sources.tables import read_table

NOT_CANCELLED = "NOT startswith(InvoiceNo, 'C')"
BEHAVIOUR = ["recency_days", "orders", "spend"]


def purchases(invoices: DataFrame) -> DataFrame:
    """Invoice lines of known customers that were bought at a known time, with that ``day``."""
    return invoices.where(NOT_CANCELLED).where("CustomerID IS NOT NULL").withColumn(
        "day", F.to_date(parse_timestamp("InvoiceDate"))).where("day IS NOT NULL")


def customer_behaviour(invoices: DataFrame) -> DataFrame:
    """Per customer: days from the last purchase to the last one of all customers, number of invoices, and money spent."""
    amount = F.coalesce(F.col("Quantity") * F.col("UnitPrice").try_cast("decimal(28,10)"), F.lit(0))
    per_customer = purchases(invoices).groupBy(F.col("CustomerID").alias("customer_id"), "InvoiceNo").agg(
        F.max("day").alias("day"), F.sum(amount).alias("amount")).groupBy("customer_id").agg(
        F.max("day").alias("last_day"), F.count("*").alias("orders"), F.sum("amount").cast("double").alias("spend"))
    latest = attach_scalars(per_customer, [F.max("last_day").alias("latest")])
    return latest.select("customer_id", F.date_diff("latest", "last_day").alias("recency_days"), "orders", "spend")


def customer_segments(invoices: DataFrame, segments: int = 5, starts: int = 4, seed: int = 7) -> DataFrame:
    """Customers with their behaviour and the ``segment`` of like customers that they belong to.

    k-means over the three measures, each scaled to mean 0 and standard deviation 1, so that none outweighs the
    others. The best of several random starts is kept. A segment depends on a customer's measures alone: customers
    who behave alike always share one. Fewer kinds of customers than ``segments`` give fewer segments.
    """
    shared_root(invoices.sparkSession)
    behaviour = customer_behaviour(invoices)
    moments = attach_scalars(behaviour, [f(c).alias(f"{c}_{name}") for c in BEHAVIOUR
                                         for name, f in (("mean", F.avg), ("spread", F.stddev_pop))])
    scaled = moments.select(*behaviour.columns, *[F.coalesce(F.try_divide(
        F.col(c) - F.col(f"{c}_mean"), F.col(f"{c}_spread")), F.lit(0.0)).alias(f"{c}_scaled") for c in BEHAVIOUR])
    # Stored, because fitting reads it many times.
    points = VectorAssembler(inputCols=[f"{c}_scaled" for c in BEHAVIOUR], outputCol="features").transform(scaled).checkpoint()
    if points.isEmpty():
        return points.select(*behaviour.columns, F.lit(0).alias("segment"))
    models = [KMeans(k=segments, seed=seed + i, maxIter=50, predictionCol="segment").fit(points) for i in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(points).select(*behaviour.columns, "segment")


def customer_retention(invoices: DataFrame) -> DataFrame:
    """Per month of first purchase: how many of the customers won then bought in each month since.

    A customer's rows shrink to one per month before they are brought together, so heavy buyers weigh no more.
    """
    months = purchases(invoices).select("CustomerID", F.trunc("day", "month").alias("month")).distinct()
    active = months.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    later = active.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later")).agg(
        F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return later.select("cohort_month", "months_later", size.alias("cohort_size"), "customers",
                        (F.col("customers") / size * 100).alias("retention_pct"))


def products_bought_together(invoices: DataFrame, per_mille: int = 1) -> DataFrame:
    """Pairs of products on at least ``per_mille`` of a thousand invoices, with their confidence both ways and lift.

    A pair is never more frequent than its rarer product, so products below the limit are dropped before any pair is
    formed. What remains is at most ``1000 / per_mille`` times the mean number of products on an invoice. Pairs are
    counted inside each task before they are sent on.
    """
    on = invoices.where(NOT_CANCELLED).select("InvoiceNo", F.upper("StockCode").alias("product")).distinct()
    n = on.agg(F.count_distinct("InvoiceNo")).first()[0]
    frequent = on.where("product IS NOT NULL").groupBy("product").agg(F.count("*").alias("on_invoices")).where(
        F.col("on_invoices") * 1000 >= n * per_mille)
    baskets = on.join(frequent, "product", "left_semi").groupBy("InvoiceNo").agg(
        F.sort_array(F.collect_list("product")).alias("products"))
    firsts = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("invoices")).where(
        F.col("invoices") * 1000 >= n * per_mille)
    a, b = (frequent.select(F.col("product").alias(f"product_{x}"), F.col("on_invoices").alias(f"with_{x}")) for x in "ab")
    return counted.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "invoices", (F.col("invoices") / F.col("with_a")).alias("confidence_a_b"),
        (F.col("invoices") / F.col("with_b")).alias("confidence_b_a"),
        (F.col("invoices") / F.col("with_a") / (F.col("with_b") / F.lit(n))).alias("lift"))


# ----------------------------------------------------------------- jobs


def run_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_segments(read_table(spark, base_dir, "invoices"))


def run_customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, base_dir, "invoices"))


def run_products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, base_dir, "invoices"))


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

CUSTOMER_RETENTION_SQL = """
WITH t AS (SELECT CustomerID AS c, try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS t FROM invoices
           WHERE CustomerID IS NOT NULL AND InvoiceNo NOT LIKE 'C%'),
m AS (SELECT DISTINCT c, CAST(date_trunc('month', t) AS DATE) AS month FROM t WHERE t IS NOT NULL),
f AS (SELECT c, min(month) AS cohort_month FROM m GROUP BY c),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
k AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS customers
      FROM m JOIN f USING (c) GROUP BY ALL)
SELECT cohort_month, months_later, cohort_size, customers, customers / cohort_size * 100 AS retention_pct
FROM k JOIN s USING (cohort_month)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT InvoiceNo, upper(StockCode) AS p FROM invoices WHERE InvoiceNo NOT LIKE 'C%'),
n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM o), c AS (SELECT p, count(*) AS k FROM o GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS invoices
          FROM o a JOIN o b ON a.InvoiceNo = b.InvoiceNo AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, invoices, invoices / a.k AS confidence_a_b, invoices / b.k AS confidence_b_a,
       invoices / a.k / (b.k / n) AS lift
FROM pairs, n, c a, c b WHERE a.p = product_a AND b.p = product_b AND invoices * 1000 >= n"""
