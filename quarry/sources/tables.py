"""Declared schemas of the raw operational tables and a loader for them.

Raw tables are read with their declared schema rather than an inferred one, so a
file with a drifting footer fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONTHS = [f"m{i:02d}" for i in range(1, 13)]


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "ARRAY<BIGINT>": T.ArrayType(T.LongType()),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def schema_of(spec: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE, ..."`` using the column types of the raw tables."""
    fields = []
    for item in spec.split(", "):
        name, dtype = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[dtype.strip().upper()], True))
    return T.StructType(fields)


_fields = schema_of


INVOICES_SCHEMA = _fields(
    "InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT, InvoiceDate STRING, "
    "UnitPrice DOUBLE, CustomerID BIGINT, Country STRING"
)

# The 21 columns of the typed regional payment feed, in feed order.
PAYMENTS_SCHEMA = _fields(
    "pay_id BIGINT, order_id BIGINT, amount DOUBLE, status STRING, payment_method STRING, "
    "payment_timestamp STRING, house_id STRING, created STRING, year BIGINT, "
    + ", ".join(f"{m} BIGINT" for m in MONTHS)
)

PAYMENT_LINES_SCHEMA = _fields("file_name STRING, line_no BIGINT, value STRING")

PAYMENT_NOTICES_SCHEMA = _fields(
    "pay_id STRING, order_id BIGINT, status STRING, amount DOUBLE, house_id STRING, created STRING, year BIGINT, "
    + ", ".join(f"{m} BIGINT" for m in MONTHS)
)

RESIDENTS_SCHEMA = _fields(
    "user_id BIGINT, first_name STRING, last_name STRING, sex STRING, cel STRING, email STRING"
)

HOUSES_SCHEMA = _fields("house_id STRING, user_id BIGINT, street STRING, ext_num INT")

HOUSE_CREDENTIALS_SCHEMA = _fields(
    "house_id STRING, year INT, " + ", ".join(f"{m} INT" for m in MONTHS)
)

STAFF_SCHEMA = _fields(
    "EMPLOYEE_ID BIGINT, FIRST_NAME STRING, LAST_NAME STRING, EMAIL STRING, PHONE_NUMBER STRING, "
    "HIRE_DATE STRING, JOB_ID STRING, SALARY INT, COMMISSION_PCT DOUBLE, MANAGER_ID BIGINT, DEPARTMENT_ID INT"
)

QUOTES_SCHEMA = _fields(
    "Date TIMESTAMP, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, AdjClose DOUBLE, Volume BIGINT, Name STRING"
)

BASKET_EVENTS_SCHEMA = _fields(
    "event STRING, event_timestamp STRING, user STRING, fruit_id ARRAY<BIGINT>, fruit_name ARRAY<STRING>"
)

RIDES_SCHEMA = _fields(
    "ride_id STRING, rideable_type STRING, started_at TIMESTAMP, ended_at TIMESTAMP, start_station_name STRING, "
    "start_station_id BIGINT, end_station_name STRING, end_station_id BIGINT, member_casual STRING"
)

FLIGHTS_SCHEMA = _fields(
    "flight_date DATE, airline STRING, flight_number STRING, origin STRING, destination STRING, "
    "departure_delay DOUBLE, arrival_delay DOUBLE, distance DOUBLE"
)

LOG_LINES_SCHEMA = _fields("file_name STRING, line_no BIGINT, value STRING")

DOCUMENTS_SCHEMA = _fields("doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")

CONVERSATIONS_SCHEMA = _fields("conv_id BIGINT, turn BIGINT, role STRING, text STRING")

SCHEMAS = {
    "invoices": INVOICES_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
    "payment_lines": PAYMENT_LINES_SCHEMA,
    "payment_notices": PAYMENT_NOTICES_SCHEMA,
    "residents": RESIDENTS_SCHEMA,
    "houses": HOUSES_SCHEMA,
    "house_credentials": HOUSE_CREDENTIALS_SCHEMA,
    "staff": STAFF_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    "basket_events": BASKET_EVENTS_SCHEMA,
    "rides": RIDES_SCHEMA,
    "flights": FLIGHTS_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
    "conversations": CONVERSATIONS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema when one exists."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
