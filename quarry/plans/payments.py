"""Payment feed jobs: cleaning both regional feeds, notifications, reconciliation and upserts.

Two regional feeds deliver the same 21-field payment record: a typed table and
raw comma-separated text lines. Notifications report status changes per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.core import strict_long, utc_date
from quarry.operators import tables
from quarry.operators.aggregates import cross_tab
from quarry.operators.cleaning import parse_strict
from quarry.operators.relational import union_sources
from quarry.session import job_dir, unique_name
from quarry.sources.files import read_delimited, write_delimited, write_parquet
from quarry.sources.tables import MONTHS, PAYMENTS_SCHEMA, read_table

INTEGER_FIELDS = ["pay_id", "order_id", "year", *MONTHS]
PAYMENT_METHODS = ["CARD", "CASH", "TRANSFER", "WALLET"]


# ----------------------------------------------------------------- cleaning


def clean_payments(payments: DataFrame) -> DataFrame:
    """Six of the 21 columns, rows with a pay id only, status and method upper-cased."""
    return payments.where(F.col("pay_id").isNotNull()).select(
        "pay_id", "order_id", "amount",
        F.upper("status").alias("status"), F.upper("payment_method").alias("payment_method"),
        "payment_timestamp",
    )


def clean_notifications(notices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Notifications whose pay id text is an integer: pay id, order id, upper-cased status, amount."""
    pay_id = strict_long("pay_id")
    return (
        notices.select(pay_id.alias("pay_id"), "order_id", F.upper("status").alias("status"), "amount", *keep)
        .where(F.col("pay_id").isNotNull())
    )


def parse_payment_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw feed lines parsed strictly into the 21 typed payment fields; bad lines are dropped."""
    return parse_strict(lines, "value", PAYMENTS_SCHEMA, ",", keep=keep)


def complete_payments(payments: DataFrame) -> DataFrame:
    """Typed feed rows whose integer fields and amount are all present (the strict schema)."""
    cond = F.col("amount").isNotNull()
    for c in INTEGER_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return payments.where(cond)


def merge_payment_feeds(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Both regional feeds under one strict schema, then cleaned as the typed feed is."""
    typed = complete_payments(payments.select(*PAYMENTS_SCHEMA.fieldNames()))
    return clean_payments(union_sources(typed, lines, PAYMENTS_SCHEMA))


def fill_missing_amounts(payments: DataFrame) -> DataFrame:
    """All 21 columns unchanged, except a missing amount becomes 0.0."""
    return payments.withColumn("amount", F.coalesce("amount", F.lit(0.0)))


# ----------------------------------------------------------------- checks and reconciliation


def payment_key_violations(payments: DataFrame) -> DataFrame:
    """Missing or repeated pay ids, with their row counts and distinct whole-row counts."""
    return tables.key_violations(payments, "pay_id")


def latest_notice_status(notices: DataFrame) -> DataFrame:
    """Per converted pay id: notice count and the status of the latest notice with a status.

    Latest means the greatest ``created`` text, ties broken by the greatest
    upper-cased status; computed as a max over a (created, status) pair, so
    each pay id's notices are combined partially on every task.
    """
    cleaned = clean_notifications(notices, keep=("created",))
    latest = F.max(F.when(F.col("status").isNotNull(), F.struct("created", "status")))
    return cleaned.groupBy("pay_id").agg(
        F.count(F.lit(1)).alias("notice_rows"), latest["status"].alias("last_notice_status")
    )


def reconcile_payments_notices(payments: DataFrame, notices: DataFrame) -> DataFrame:
    """Per pay id on either side: payment rows, notice rows and the latest notice status.

    Both sides are reduced to one row per pay id before the full outer join, so
    a pay id repeated many times costs one row in the join.
    """
    pays = payments.where(F.col("pay_id").isNotNull()).groupBy("pay_id").agg(
        F.count(F.lit(1)).alias("payment_rows")
    )
    return (
        pays.join(latest_notice_status(notices), "pay_id", "full")
        .select(
            "pay_id",
            F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"),
            F.coalesce("notice_rows", F.lit(0)).cast("bigint").alias("notice_rows"),
            "last_notice_status",
        )
    )


def latest_notice_per_payment(notices: DataFrame) -> DataFrame:
    """One cleaned notice per pay id: greatest created, then status, amount, order id (NULLs lowest)."""
    cleaned = clean_notifications(notices, keep=("created",)).where(F.col("status").isNotNull())
    best = F.max(F.struct("created", "status", "amount", "order_id")).alias("b")
    return cleaned.groupBy("pay_id").agg(best).select(
        "pay_id", F.col("b.order_id").alias("order_id"), F.col("b.amount").alias("amount"),
        F.col("b.status").alias("status"), F.col("b.created").alias("created"),
    )


def apply_payment_notices(target: DataFrame, notices: DataFrame) -> DataFrame:
    """Upserts the latest notice status into cleaned payments.

    Every target row stays (repeats included) with its status replaced where a
    notice exists for its pay id; notified pay ids absent from the target are
    inserted with NULL method and timestamp. Several notices left for one pay id
    after the reduction would raise, as a merge must not be ambiguous.
    """
    source = latest_notice_per_payment(notices)
    return tables.merge_rows(
        target, source, ["pay_id"],
        sets={"status": F.col(f"{tables.SOURCE_PREFIX}status")},
        insert={"pay_id": F.col("pay_id"), "order_id": F.col("order_id"), "amount": F.col("amount"),
                "status": F.col("status")},
    )


def payment_status_method_crosstab(clean: DataFrame) -> DataFrame:
    """Count of cleaned payments per (status, method), one column per method, 0 for absent pairs."""
    return cross_tab(clean, "status", "payment_method", PAYMENT_METHODS, null_row="null", null_col="null_method")


# Layouts of payment_timestamp in the typed feed: ISO instant with Z, plain date-time, day-first date-time.
PAYMENT_TIME_ISO = "yyyy-MM-dd'T'HH:mm:ssX"
PAYMENT_TIME_LAYOUTS = ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"]


def payment_day(c: str = "payment_timestamp"):
    """Calendar day of a payment timestamp in any of its layouts (UTC); NULL when none parses."""
    iso = utc_date(F.try_to_timestamp(F.col(c), F.lit(PAYMENT_TIME_ISO)))
    others = [F.to_date(F.try_to_timestamp(F.col(c), F.lit(fmt))) for fmt in PAYMENT_TIME_LAYOUTS]
    return F.coalesce(iso, *others)


def late_payment_lag(payments: DataFrame, late_days: int = 30) -> DataFrame:
    """Per upper-cased method: payments with both dates, mean days from payment to record, share recorded late.

    Late means the record was created more than ``late_days`` days after the
    payment; the share is rounded to two decimals.
    """
    lag = F.datediff(F.try_to_date(F.col("created"), "yyyy-MM-dd"), payment_day())
    rows = payments.where(F.col("pay_id").isNotNull()).select(
        F.upper("payment_method").alias("payment_method"), lag.alias("lag")
    ).where(F.col("lag").isNotNull())
    out = rows.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("lag").cast("bigint")).alias("__lag"),
        F.count_if(F.col("lag") > late_days).alias("__late"),
    )
    return out.select(
        "payment_method", "payments",
        (F.col("__lag").cast("double") / F.col("payments")).alias("avg_lag_days"),
        F.round(F.col("__late").cast("double") / F.col("payments") * 100, 2).alias("late_pct"),
    )


# ----------------------------------------------------------------- jobs


def _payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payments")


def _delimited_job(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Writes comma-separated text under a header line and returns the rows read back."""
    path = f"{job_dir(spark, label)}/out"
    write_delimited(df, path)
    return read_delimited(spark, path, df.schema)


def run_clean_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _delimited_job(spark, clean_payments(_payments(spark, base_dir)), "clean_payments")


def run_clean_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    notices = read_table(spark, base_dir, "payment_notices")
    return _delimited_job(spark, clean_notifications(notices), "clean_notifications")


def run_merge_payment_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = merge_payment_feeds(_payments(spark, base_dir), read_table(spark, base_dir, "payment_lines"))
    return _delimited_job(spark, merged, "merged_payments")


def run_fill_missing_payment_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _delimited_job(spark, fill_missing_amounts(_payments(spark, base_dir)), "payments_filled")


def run_payment_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the report of key violations; only when it is empty, stores the payments with pay_id as their row identity."""
    payments = _payments(spark, base_dir)
    report = f"{job_dir(spark, 'payment_keys')}/violations"
    write_parquet(payment_key_violations(payments), report)
    violations = spark.read.parquet(report)
    if violations.isEmpty():
        table = unique_name("payments")
        tables.create_table_as(payments, table, job_dir(spark, "payments"))
        tables.set_identifier(spark, table, ["pay_id"])
    return violations


def run_reconcile_payments_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_payments_notices(_payments(spark, base_dir), read_table(spark, base_dir, "payment_notices"))


def run_apply_payment_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores cleaned payments, upserts the notices into that table by a rewrite, returns the table."""
    table = unique_name("clean_payments")
    tables.create_table_as(clean_payments(_payments(spark, base_dir)), table, job_dir(spark, "clean_payments"))
    merged = apply_payment_notices(tables.read_table(spark, table), read_table(spark, base_dir, "payment_notices"))
    tables.rewrite_table(spark, table, merged)
    return tables.read_table(spark, table)


def run_late_payment_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_payment_lag(_payments(spark, base_dir))


def run_payment_status_method_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_status_method_crosstab(clean_payments(_payments(spark, base_dir)))


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

_INT_TEXT = r"'^\s*([+-]?[0-9]+)\s*$'"
_DEC_TEXT = r"'^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$'"


def _strict_int_sql(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, {_INT_TEXT}, 1), '') AS BIGINT)"


def _strict_dec_sql(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, {_DEC_TEXT}, 1), '') AS DOUBLE)"


def _parsed_lines_sql(keep: str = "") -> str:
    names = PAYMENTS_SCHEMA.fieldNames()
    cols, checks = [], ["len(p) >= 21"]
    for i, name in enumerate(names, start=1):
        if name in INTEGER_FIELDS:
            expr = _strict_int_sql(f"p[{i}]")
            checks.append(f"{expr} IS NOT NULL")
        elif name == "amount":
            expr = _strict_dec_sql(f"p[{i}]")
            checks.append(f"{expr} IS NOT NULL")
        else:
            expr = f"p[{i}]"
        cols.append(f"{expr} AS {name}")
    lead = f"{keep}, " if keep else ""
    return (
        f"SELECT {lead}{', '.join(cols)} FROM (SELECT {lead}string_split(value, ',') AS p FROM payment_lines) "
        f"WHERE {' AND '.join(checks)}"
    )


# Every strictly parsed feed line with the file it came from.
PARSED_PAYMENT_LINES_WITH_FILE_SQL = _parsed_lines_sql("file_name")


CLEAN_PAYMENTS_SQL = """
SELECT pay_id, order_id, amount, upper(status) AS status, upper(payment_method) AS payment_method, payment_timestamp
FROM payments WHERE pay_id IS NOT NULL"""

CLEAN_NOTIFICATIONS_SQL = f"""
SELECT * FROM (
  SELECT {_strict_int_sql('pay_id')} AS pay_id, order_id, upper(status) AS status, amount FROM payment_notices)
WHERE pay_id IS NOT NULL"""

MERGE_PAYMENT_FEEDS_SQL = f"""
WITH typed AS (
  SELECT * FROM payments WHERE amount IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in INTEGER_FIELDS)}),
parsed AS ({_parsed_lines_sql()}),
merged AS (SELECT * FROM typed UNION ALL SELECT * FROM parsed)
SELECT pay_id, order_id, amount, upper(status) AS status, upper(payment_method) AS payment_method, payment_timestamp
FROM merged WHERE pay_id IS NOT NULL"""

FILL_MISSING_PAYMENT_AMOUNTS_SQL = f"""
SELECT pay_id, order_id, coalesce(amount, 0.0) AS amount, status, payment_method, payment_timestamp, house_id,
       created, year, {', '.join(MONTHS)}
FROM payments"""

PAYMENT_KEY_VIOLATIONS_SQL = f"""
WITH whole AS (SELECT pay_id, COUNT(*) AS n FROM payments GROUP BY ALL_COLUMNS_PLACEHOLDER),
per AS (SELECT pay_id, SUM(n) AS rows, COUNT(*) AS distinct_rows FROM whole GROUP BY pay_id)
SELECT pay_id, CASE WHEN pay_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS issue,
       CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM per WHERE pay_id IS NULL OR rows > 1""".replace(
    "ALL_COLUMNS_PLACEHOLDER", ", ".join(PAYMENTS_SCHEMA.fieldNames())
)

RECONCILE_PAYMENTS_NOTICES_SQL = f"""
WITH p AS (SELECT pay_id, COUNT(*) AS payment_rows FROM payments WHERE pay_id IS NOT NULL GROUP BY pay_id),
n AS (SELECT {_strict_int_sql('pay_id')} AS pay_id, upper(status) AS status, created FROM payment_notices),
nn AS (SELECT pay_id, COUNT(*) AS notice_rows,
              (max(struct_pack(c := created, s := status)) FILTER (WHERE status IS NOT NULL)).s AS last_notice_status
       FROM n WHERE pay_id IS NOT NULL GROUP BY pay_id)
SELECT coalesce(p.pay_id, nn.pay_id) AS pay_id, CAST(coalesce(payment_rows, 0) AS BIGINT) AS payment_rows,
       CAST(coalesce(notice_rows, 0) AS BIGINT) AS notice_rows, last_notice_status
FROM p FULL OUTER JOIN nn ON p.pay_id = nn.pay_id"""

APPLY_PAYMENT_NOTICES_SQL = f"""
WITH target AS ({CLEAN_PAYMENTS_SQL}),
n AS (SELECT {_strict_int_sql('pay_id')} AS pay_id, order_id, upper(status) AS status, amount, created
      FROM payment_notices),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pay_id ORDER BY created DESC, status DESC,
                                         amount DESC NULLS LAST, order_id DESC NULLS LAST) AS rn
           FROM n WHERE pay_id IS NOT NULL AND status IS NOT NULL),
src AS (SELECT * FROM ranked WHERE rn = 1)
SELECT t.pay_id, t.order_id, t.amount, coalesce(s.status, t.status) AS status, t.payment_method, t.payment_timestamp
FROM target t LEFT JOIN src s ON t.pay_id = s.pay_id
UNION ALL
SELECT s.pay_id, s.order_id, s.amount, s.status, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM src s WHERE s.pay_id NOT IN (SELECT pay_id FROM target)"""

PAYMENT_STATUS_METHOD_CROSSTAB_SQL = f"""
WITH c AS ({CLEAN_PAYMENTS_SQL})
SELECT coalesce(status, 'null') AS status_payment_method,
       {', '.join(f"COUNT(*) FILTER (WHERE payment_method = '{m}') AS {m}" for m in PAYMENT_METHODS)},
       COUNT(*) FILTER (WHERE payment_method IS NULL) AS null_method
FROM c GROUP BY 1"""

LATE_PAYMENT_LAG_SQL = """
WITH p AS (
  SELECT upper(payment_method) AS payment_method,
         coalesce(CAST(try_strptime(payment_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS DATE),
                  CAST(try_strptime(payment_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE),
                  CAST(try_strptime(payment_timestamp, '%d/%m/%Y %H:%M') AS DATE)) AS pay_day,
         CAST(try_strptime(created, '%Y-%m-%d') AS DATE) AS created_day
  FROM payments WHERE pay_id IS NOT NULL),
l AS (SELECT payment_method, date_diff('day', pay_day, created_day) AS lag FROM p
      WHERE pay_day IS NOT NULL AND created_day IS NOT NULL)
SELECT payment_method, COUNT(*) AS payments, CAST(SUM(lag) AS DOUBLE) / COUNT(*) AS avg_lag_days,
       CAST(round(CAST(CAST(COUNT(*) FILTER (WHERE lag > 30) AS DOUBLE) / COUNT(*) * 100 AS DECIMAL(38,10)), 2)
            AS DOUBLE) AS late_pct
FROM l GROUP BY payment_method"""
