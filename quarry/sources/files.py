"""File and database input and output.

Readers take explicit schemas where the layout is known (no inference scan);
writers default to failing when the target exists, so a job never silently
replaces an earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro is built into Spark but registered only under its class name in some distributions.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
# Rows per database round trip when loading a relational table.
JDBC_BATCH_ROWS = 500
# Rows per delimited text file: such a file is read back by one task, as fields may hold line breaks.
DELIMITED_FILE_ROWS = 1_000_000
# Text is written with the spaces around it.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# ----------------------------------------------------------------- CSV and delimited text


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Delimited text as string columns; ``_c0, _c1, ...`` names without a header."""
    return spark.read.option("header", header).option("sep", sep).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header plus type inference (costs one extra pass over the files)."""
    return spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
               sep: str = ",") -> DataFrame:
    """Delimited text as records of a declared schema; unparseable fields become NULL."""
    return spark.read.schema(schema).option("header", header).option("sep", sep).csv(path)


def read_csv_clean(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """A folder of CSV files with malformed records dropped.

    Every field is validated before any projection: a record is malformed if
    any field fails its type, whichever columns the caller later selects.
    """
    corrupt = "__corrupt"
    with_corrupt = T.StructType(schema.fields + [T.StructField(corrupt, T.StringType())])
    df = (
        spark.read.schema(with_corrupt).option("header", header).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt).csv(path)
    )
    # Referencing every field keeps all of them parsed (and checked) whatever the caller selects later.
    every_field = F.size(F.array(*[F.col(f.name).isNull() for f in schema.fields])) >= 0
    return df.where(F.col(corrupt).isNull() & every_field).drop(corrupt)


def read_csv_columns(spark: SparkSession, path: str, columns: Sequence[str], date_columns: Sequence[str] = (),
                     date_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Named columns of a CSV file kept as text (codes keep leading zeros); dates parsed."""
    df = spark.read.option("header", True).csv(path).select(*columns)
    return df.withColumns({c: F.try_to_timestamp(F.col(c), F.lit(date_format)) for c in date_columns})


def read_csv_after_preamble(spark: SparkSession, path: str, schema: T.StructType, skip: int = 1,
                            sep: str = ",") -> DataFrame:
    """CSV files whose first ``skip`` lines are a preamble; the next line is the header.

    Each file is read whole (one task per file, files in parallel) so line
    positions are known; preamble and header lines are dropped and the rest
    parsed with the schema.
    """
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.col("value"), r"\r?\n", -1)).alias("pos", "line"))
    body = lines.where((F.col("pos") > skip) & (F.col("line") != ""))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = body.select(F.from_csv(F.col("line"), ddl, {"sep": sep}).alias("r"))
    return parsed.select("r.*")


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """CSV output; fails when ``path`` exists unless another mode is given."""
    df.write.mode(mode).option("header", header).options(**KEEP_SPACES).csv(path)


def write_single_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """One part file, for results known to be small (a final report)."""
    df.coalesce(1).write.mode("errorifexists").option("header", header).options(**KEEP_SPACES).csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Comma-separated fields under a header line; fields holding the separator or a line break are quoted.

    Leading and trailing spaces of text are written as they are.
    """
    (
        df.write.mode("errorifexists").option("header", True).option("sep", sep)
        .option("maxRecordsPerFile", DELIMITED_FILE_ROWS).options(**KEEP_SPACES).csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Reads back output of :func:`write_delimited` with its schema.

    The writer leaves NULL fields empty and quotes empty text as ``""``; no
    text is treated as a NULL marker on reading, so both come back as written.
    """
    return (
        spark.read.schema(schema).option("header", True).option("sep", sep).option("nullValue", "\u0000")
        .option("multiLine", True).options(**KEEP_SPACES).csv(path)
    )


# ----------------------------------------------------------------- JSON, text, binary formats


def read_json(spark: SparkSession, path: str, multiline: bool = False, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines, or one object / top-level array per file with ``multiline``; nesting is kept."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in a ``value`` column, from a local path or an object-store URI."""
    return spark.read.text(path)


def decoded_path() -> Column:
    """The path of the file a row comes from, as the file system shows it; metadata writes a space as ``%20``."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_text_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Lines paired with the path of the file they come from."""
    return (
        spark.read.text(path, recursiveFileLookup=recursive)
        .select(decoded_path().alias("file_name"), F.col("value").alias("line"))
    )


def read_whole_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per file: its path and whole text."""
    return (
        spark.read.text(path, wholetext=True, recursiveFileLookup=recursive)
        .select(decoded_path().alias("file_name"), F.col("value").alias("text"))
    )


def read_binary_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Parquet or Avro files."""
    if fmt == "avro":
        return spark.read.format(AVRO_FORMAT).load(path)
    return spark.read.format(fmt).load(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines; NULL fields are left out of each object."""
    df.write.mode(mode).json(path)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Plain text; ``df`` must hold exactly one string column."""
    if len(df.columns) != 1 or not isinstance(df.schema.fields[0].dataType, T.StringType):
        raise ValueError("text output needs exactly one string column")
    df.write.mode(mode).text(path)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).format(AVRO_FORMAT).save(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# ----------------------------------------------------------------- databases and connectors


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Scans a database table, split into parallel range queries on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", num_partitions)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, column_types: str | None = None,
                batch_rows: int = JDBC_BATCH_ROWS, properties: dict | None = None) -> None:
    """Appends rows, creating the table with ``column_types`` when absent; inserts in batches."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_rows)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_refresh(df: DataFrame, url: str, table: str, batch_rows: int = JDBC_BATCH_ROWS,
                 properties: dict | None = None) -> None:
    """Empties the table keeping its definition (TRUNCATE), then inserts the rows in batches."""
    writer = (
        df.write.format("jdbc").mode("overwrite").option("truncate", True).option("url", url)
        .option("dbtable", table).option("batchsize", batch_rows)
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_connector(spark: SparkSession, fmt: str, options: dict) -> DataFrame:
    """Reads through any installed connector (a warehouse table, for example)."""
    return spark.read.format(fmt).options(**options).load()


def write_connector(df: DataFrame, fmt: str, options: dict, mode: str = "append") -> None:
    """Writes through any installed connector (options carry e.g. a staging bucket)."""
    df.write.format(fmt).options(**options).mode(mode).save()
