"""Table definition, change and maintenance on plain Parquet catalog tables.

Parquet tables cannot be changed in place, so every change (delete, update,
merge, schema change, compaction, re-partitioning) is a *rewrite*:

1. compute the new rows from the current table, lazily;
2. write them to a fresh folder ``<table root>/v-<id>`` (never over files that
   are being read);
3. repoint the catalog entry: drop the external table (its files survive) and
   create it again over the new folder, recovering partitions if any.

The previous version's files stay where they are until a maintenance job lists
them as unreferenced (``orphan_files``) and an operator removes them. Commits
assume a single writer per table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

VERSION_PROPERTY = "quarry.version"
# Rows per data file before a writing task starts a new file.
MAX_RECORDS_PER_FILE = 5_000_000
IDENTIFIER_PROPERTY = "quarry.identifier-fields"


# ----------------------------------------------------------------- catalog helpers


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _pairs(properties: dict[str, str]) -> str:
    """Properties as SQL text literals, quotes and backslashes escaped."""
    def text(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"{text(k)} = {text(v)}" for k, v in properties.items())


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder the table currently points to."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    raise ValueError(f"table {name} has no location")


def table_root(spark: SparkSession, name: str) -> str:
    """The folder that holds all versions of the table (parent of the current version)."""
    loc = table_location(spark, name)
    return loc.rsplit("/", 1)[0]


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def bucket_spec(spark: SparkSession, name: str) -> tuple[list[str], int] | None:
    """Bucket columns and count of a bucketed table, or None."""
    cols = [c.name for c in spark.catalog.listColumns(name) if c.isBucket]
    if not cols:
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect():
        if row.col_name == "Num Buckets":
            return cols, int(row.data_type)
    return None


def _write_version(df: DataFrame, folder: str, partition_by: Sequence[str],
                   buckets: tuple[Sequence[str], int] | None, max_records: int | None = None) -> None:
    """Writes one table version; bucketed versions go through a short-lived external catalog entry."""
    if buckets:  # so that each bucket of a partition is one file, not one per task
        df = df.repartition(buckets[1], *buckets[0])
    writer = df.write.mode("errorifexists")
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if not buckets:
        writer.parquet(folder)
        return
    staging = f"quarry_staging_{uuid.uuid4().hex[:12]}"
    writer.bucketBy(buckets[1], *buckets[0]).sortBy(*buckets[0]).format("parquet").option("path", folder) \
        .saveAsTable(staging)
    df.sparkSession.sql(f"DROP TABLE {_quote(staging)}")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return {r.key: r.value for r in rows}


def table_version(spark: SparkSession, name: str) -> int:
    return int(table_properties(spark, name).get(VERSION_PROPERTY, "0"))


def _register(spark: SparkSession, name: str, schema: T.StructType, location: str,
              partition_by: Sequence[str], properties: dict[str, str], written: bool = True,
              buckets: tuple[Sequence[str], int] | None = None) -> None:
    data_fields = [f for f in schema.fields if f.name not in partition_by]
    part_fields = [schema[p] for p in partition_by]
    cols = _ddl(T.StructType(data_fields + part_fields))
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    if buckets:
        bucket_cols = ", ".join(f"`{c}`" for c in buckets[0])
        parts += f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {buckets[1]} BUCKETS"
    props = ""
    if properties:
        props = f" TBLPROPERTIES ({_pairs(properties)})"
    spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet{parts} LOCATION '{location}'{props}")
    if partition_by and written:
        spark.catalog.recoverPartitions(name)


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Reads a catalog table, presenting its columns in the stored logical order."""
    df = spark.table(name)
    order = columns or table_properties(spark, name).get("quarry.columns", "").split(",")
    order = [c for c in order if c]
    return df.select(*order) if order else df


# ----------------------------------------------------------------- creation and loading


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_by: Sequence[str] = (), properties: dict[str, str] | None = None) -> None:
    """Creates an empty external Parquet table (``IF NOT EXISTS`` semantics)."""
    if table_exists(spark, name):
        return
    folder = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    props = {VERSION_PROPERTY: "0", "quarry.columns": ",".join(schema.fieldNames()), **(properties or {})}
    _register(spark, name, schema, folder, list(partition_by), props, written=False)


def create_table_as(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = (),
                    if_not_exists: bool = True, properties: dict[str, str] | None = None,
                    one_task_per_partition: bool = False, bucket_by: Sequence[str] = (),
                    buckets: int = 200) -> bool:
    """CTAS: writes ``df`` as a new table; returns False when it already existed and nothing was written.

    ``bucket_by`` hash-distributes rows into ``buckets`` files per partition, so
    later joins and aggregations on those columns read the table without
    shuffling it. Such a join cannot split a hot key: use it for even keys only.
    """
    spark = df.sparkSession
    if table_exists(spark, name):
        if if_not_exists:
            return False
        raise ValueError(f"table {name} already exists")
    folder = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    out = df.repartition(*partition_by) if (one_task_per_partition and partition_by) else df
    spec = None
    if bucket_by:
        spec = (list(bucket_by), buckets)
    # One task per partition still rolls over to a new file every so many rows.
    _write_version(out, folder, list(partition_by), spec, MAX_RECORDS_PER_FILE if one_task_per_partition else None)
    props = {VERSION_PROPERTY: "1", "quarry.columns": ",".join(df.columns), **(properties or {})}
    _register(spark, name, df.schema, folder, list(partition_by), props, buckets=spec)
    return True


def insert_rows(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Appends rows, aligning columns by name (missing columns become NULL)."""
    target = spark.table(name)
    cols = []
    for f in target.schema.fields:
        cols.append(F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name))
    df.select(*cols).write.insertInto(name)


def append_or_create(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()) -> None:
    """Appends ``df`` to table ``name``, creating the table first when it is absent."""
    spark = df.sparkSession
    create_table(spark, name, df.schema, location, partition_by)
    insert_rows(spark, name, df)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replaces exactly the partitions present in ``df``; other partitions are untouched."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        target = spark.table(name)
        parts = partition_columns(spark, name)
        out = df.select(*target.columns)
        if parts:
            # Cluster rows by partition so each partition gets few files; skewed partitions are still split.
            out = out.hint("rebalance", *parts)
        out.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def partition_values(spark: SparkSession, name: str, column: str) -> list[str]:
    """Values of one partition column present in the catalog (metadata only)."""
    values = []
    for row in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect():
        for part in row[0].split("/"):
            key, _, value = part.partition("=")
            if key == column:
                values.append(value)
    return values


def replace_partition_range(df: DataFrame, name: str, column: str, start, end) -> None:
    """Makes the partitions with ``start <= column <= end`` hold exactly the rows of ``df``.

    Partitions of the range that ``df`` no longer fills disappear from the
    table (their files stay until listed as orphans); partitions outside the
    range are untouched. The new rows are written first, so a run that fails
    leaves the stored partitions in place.
    """
    spark = df.sparkSession
    kind = spark.table(name).schema[column].dataType
    rows = df.where(F.col(column).between(F.lit(start), F.lit(end))).persist()
    try:
        filled = [r[0] for r in rows.select(F.col(column).cast(kind)).distinct().collect()]
        overwrite_partitions(rows, name)
    finally:
        rows.unpersist()
    stored = spark.createDataFrame([(v,) for v in partition_values(spark, name, column)], "text string")
    value = F.col("text").try_cast(kind)
    stale = [r["text"] for r in stored.where(value.between(F.lit(start), F.lit(end))).select("text", value.alias("value"))
             .collect() if r["value"] not in filled]
    if stale:
        specs = ", ".join(f"PARTITION (`{column}` = '{v}')" for v in stale)
        spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS {specs}")


def overwrite_partition(df: DataFrame, name: str, spec: dict) -> None:
    """Replaces one named partition with ``df`` (which must only hold rows of it)."""
    cond = F.lit(True)
    for k, v in spec.items():
        cond = cond & (F.col(k) == F.lit(v))
    overwrite_partitions(df.where(cond), name)


def rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    """Renames a table; its files and properties stay as they are."""
    spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(new_name)}")


def set_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    """Sets table properties (key/value text)."""
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({_pairs(properties)})")


def drop_table(spark: SparkSession, name: str) -> None:
    """Removes the catalog entry; the table's files stay for the orphan-file listing to report."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


@contextmanager
def work_table(df: DataFrame, label: str) -> Iterator[str]:
    """Stores ``df`` in a table of its own for the length of a ``with`` block; table and files are gone afterwards.

    The catalog manages the table's files, so dropping it removes them, also when the block fails.
    """
    spark = df.sparkSession
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").saveAsTable(name)
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {_quote(name)} PURGE")


def repartition_table(spark: SparkSession, name: str, partition_by: Sequence[str]) -> DataFrame:
    """Changes a table's partition columns (adds, drops or replaces them); rows are unchanged."""
    current = read_table(spark, name)
    rewrite_table(spark, name, current.hint("rebalance", *partition_by) if partition_by else current,
                  partition_by=list(partition_by))
    return read_table(spark, name)


# ----------------------------------------------------------------- rewrites


def rewrite_table(spark: SparkSession, name: str, new_rows: DataFrame,
                  partition_by: Sequence[str] | None = None, sort_within: Sequence[str] = (),
                  num_files: int | None = None, range_by: Sequence[str] = (),
                  properties: dict[str, str] | None = None) -> str:
    """Writes ``new_rows`` to a fresh version folder and repoints ``name`` to it.

    ``new_rows`` is usually computed from the table itself; it is written in
    full before the catalog entry changes, so readers see the old rows or the
    new ones. Between dropping and creating the entry the name is missing for a
    moment. Properties stay; a declared identity stays only if the new rows
    still have it. Returns the new folder.
    """
    props = table_properties(spark, name)
    parts = list(partition_columns(spark, name) if partition_by is None else partition_by)
    spec = bucket_spec(spark, name)
    if spec and not all(c in new_rows.columns for c in spec[0]):
        spec = None
    folder = f"{table_root(spark, name)}/v-{uuid.uuid4().hex[:12]}"
    out = new_rows
    if range_by:
        out = out.repartitionByRange(num_files, *range_by) if num_files else out.repartitionByRange(*range_by)
    elif num_files:
        out = out.repartition(num_files)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    _write_version(out, folder, parts, spec)
    keep = {k: v for k, v in props.items() if not k.startswith("transient_")}
    identity = [k for k in keep.pop(IDENTIFIER_PROPERTY, "").split(",") if k]
    keep[VERSION_PROPERTY] = str(int(keep.get(VERSION_PROPERTY, "0")) + 1)
    keep["quarry.columns"] = ",".join(new_rows.columns)
    keep.update(properties or {})
    spark.sql(f"DROP TABLE {_quote(name)}")
    _register(spark, name, new_rows.schema, folder, parts, keep, buckets=spec)
    if identity and set(identity) <= set(new_rows.columns):
        set_identifier(spark, name, identity)
    return folder


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is not true; an unknown (NULL) condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def update_rows(df: DataFrame, condition: Column, sets: dict[str, Column]) -> DataFrame:
    """Assigns several columns where ``condition`` is true, all computed from the old row."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, expr).otherwise(F.col(c)) for c, expr in sets.items()})


class MergeConflict(ValueError):
    """Raised when several source rows match one target row."""


# Inside ``merge_rows`` conditions and assignments, source columns carry this prefix.
SOURCE_PREFIX = "src__"


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raises :class:`MergeConflict` when two rows of ``df`` share a key (one aggregation job)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise MergeConflict(f"several source rows share a key among {list(keys)}")


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
               sets: dict[str, Column] | None = None, when_matched: Column | None = None,
               insert: dict[str, Column] | None = None, check_duplicates: bool = True) -> DataFrame:
    """MERGE of ``source`` into ``target`` on ``keys``.

    * matched target rows for which ``when_matched`` holds take the ``sets``
      assignments; other matched rows stay as they are;
    * source rows whose key is absent from the target are inserted, with
      ``insert`` giving each target column from source columns (others NULL).

    In ``sets`` and ``when_matched`` target columns are plain names and source
    columns are ``src__<name>``; in ``insert`` source columns are plain names.
    Several source rows for one key raise :class:`MergeConflict`. Every target
    row is kept, repeats included; the target stays the streamed (left) side
    of the join so adaptive execution can split a hot key.
    """
    keys = list(keys)
    if check_duplicates:
        assert_unique_keys(source, keys)
    src = source.select(*[F.col(c).alias(f"{SOURCE_PREFIX}{c}") for c in source.columns])
    cond = None
    for k in keys:
        c = target[k] == src[f"{SOURCE_PREFIX}{k}"]
        cond = c if cond is None else cond & c
    joined = target.join(src, cond, "left")
    hit = F.col(f"{SOURCE_PREFIX}{keys[0]}").isNotNull()
    if when_matched is not None:
        hit = hit & F.coalesce(when_matched, F.lit(False))
    updates = {c: F.when(hit, e).otherwise(F.col(c)) for c, e in (sets or {}).items()}
    updated = joined.withColumns(updates).select(*target.columns)
    # New keys: compared against the distinct target keys, so repeats in the target cost nothing.
    target_keys = target.select(*keys).distinct()
    new_rows = source.join(target_keys, keys, "left_anti")
    insert = insert if insert is not None else {c: F.col(c) for c in target.columns if c in source.columns}
    inserted = new_rows.select(*[
        (insert[c] if c in insert else F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in target.columns
    ])
    return updated.unionByName(inserted)


# ----------------------------------------------------------------- schema evolution


@dataclass(frozen=True)
class AddColumn:
    name: str
    dtype: str
    after: str | None = None
    first: bool = False


@dataclass(frozen=True)
class RenameColumn:
    old: str
    new: str


@dataclass(frozen=True)
class WidenColumn:
    name: str
    dtype: str


@dataclass(frozen=True)
class MoveColumn:
    name: str
    first: bool = True
    after: str | None = None


@dataclass(frozen=True)
class DropColumn:
    name: str


_WIDENINGS = {
    ("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("tinyint", "smallint"),
    ("tinyint", "int"), ("tinyint", "bigint"), ("float", "double"),
}


def evolve_frame(df: DataFrame, changes: Sequence) -> DataFrame:
    """Applies schema changes, in order, to a DataFrame as one projection."""
    cols: list[tuple[str, Column]] = [(c, F.col(f"`{c}`")) for c in df.columns]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for ch in changes:
        names = [n for n, _ in cols]
        if isinstance(ch, AddColumn):
            if ch.name in names:
                raise ValueError(f"column {ch.name} exists")
            entry = (ch.name, F.lit(None).cast(ch.dtype))
            types[ch.name] = ch.dtype
            if ch.first:
                cols.insert(0, entry)
            elif ch.after:
                cols.insert(names.index(ch.after) + 1, entry)
            else:
                cols.append(entry)
        elif isinstance(ch, RenameColumn):
            i = names.index(ch.old)
            cols[i] = (ch.new, cols[i][1])
            types[ch.new] = types.pop(ch.old)
        elif isinstance(ch, WidenColumn):
            i = names.index(ch.name)
            if (types[ch.name], ch.dtype) not in _WIDENINGS and types[ch.name] != ch.dtype:
                raise ValueError(f"cannot widen {types[ch.name]} to {ch.dtype}")
            cols[i] = (ch.name, cols[i][1].cast(ch.dtype))
            types[ch.name] = ch.dtype
        elif isinstance(ch, MoveColumn):
            i = names.index(ch.name)
            entry = cols.pop(i)
            names = [n for n, _ in cols]
            if ch.after:
                cols.insert(names.index(ch.after) + 1, entry)
            else:
                cols.insert(0, entry)
        elif isinstance(ch, DropColumn):
            cols.pop(names.index(ch.name))
        else:
            raise TypeError(f"unknown schema change {ch!r}")
    return df.select(*[c.alias(n) for n, c in cols])


def evolve_table(spark: SparkSession, name: str, changes: Sequence) -> DataFrame:
    """Applies schema changes to a stored table with one rewrite, keeping every row.

    All changes are folded into one projection, so the table is rewritten once
    however many changes are listed. Returns the table in its new column order.
    """
    current = read_table(spark, name)
    parts = [p for p in partition_columns(spark, name)]
    new = evolve_frame(current, changes)
    kept_parts = [p for p in parts if p in new.columns]
    rewrite_table(spark, name, new, partition_by=kept_parts)
    return read_table(spark, name)


# ----------------------------------------------------------------- layout


def write_ordered(df: DataFrame, cols: Sequence[str], num_files: int | None = None) -> DataFrame:
    """Range-partitions then sorts within partitions, so each file holds a sorted key range."""
    out = df.repartitionByRange(num_files, *cols) if num_files else df.repartitionByRange(*cols)
    return out.sortWithinPartitions(*cols)


def write_distributed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Hash-partitions by the table's partition columns so each partition is written by one task."""
    return df.repartition(*cols)


def compact_table(spark: SparkSession, name: str, sort_by: Sequence[str],
                  target_file_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrites a table as fewer, larger files, each sorted by ``sort_by``; rows are unchanged.

    The file count comes from the table's current byte size (file metadata only),
    capped below the current number of files.
    """
    files, total = _table_files(spark, name)
    wanted = max(1, -(-total // target_file_bytes))
    num = max(1, min(wanted, files - 1)) if files > 1 else 1
    current = read_table(spark, name)
    return rewrite_table(spark, name, current, num_files=num, range_by=sort_by, sort_within=sort_by)


def _table_files(spark: SparkSession, name: str) -> tuple[int, int]:
    loc = table_location(spark, name)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet").load(loc).select("length")
    )
    row = listing.agg(F.count("*").alias("n"), F.sum("length").alias("bytes")).first()
    return int(row.n), int(row.bytes or 0)


def data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet data file below ``folder``: path and size, content not read."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet").load(folder).select("path", "length", "modificationTime")
    )


def referenced_files(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Files the given tables currently read, those without rows included; taken from their file lists."""
    listed = {unquote(f) for n in names for f in spark.table(n).inputFiles()}
    return spark.createDataFrame([(re.sub("^file:/+", "file:/", f),) for f in sorted(listed)], "path string")


def orphan_files(spark: SparkSession, folder: str, tables: Sequence[str]) -> DataFrame:
    """Dry run: data files below ``folder`` that none of ``tables`` refers to. Nothing is removed."""
    listing = data_files(spark, folder)
    used = referenced_files(spark, tables)
    return listing.join(used, "path", "left_anti")


# ----------------------------------------------------------------- identity and versions


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """NULL or repeated values of ``key``: one row per offending value with its row counts.

    ``rows`` counts rows with that key; ``distinct_rows`` counts distinct whole
    rows among them. Keys are counted first (partial aggregation, one small
    shuffle); only rows whose key is NULL or repeated are then grouped as whole
    rows, so the wide shuffle is limited to the offending rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    repeated = counts.where(F.col(key).isNotNull() & (F.col("rows") > 1))
    suspects = df.join(repeated.select(key), key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    whole = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = whole.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    offending = counts.where(F.col(key).isNull() | (F.col("rows") > 1))
    return (
        offending.join(per_key, offending[key].eqNullSafe(per_key[key]), "left")
        .select(
            offending[key],
            F.when(offending[key].isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("issue"),
            F.col("rows").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
        )
    )


def set_identifier(spark: SparkSession, name: str, keys: Sequence[str]) -> bool:
    """Declares ``keys`` the row identity of table ``name`` when they are non-NULL and unique.

    Returns whether the property was set.
    """
    df = spark.table(name)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = df.groupBy(*keys).count().where((F.col("count") > 1) | any_null).limit(1).count()
    if bad:
        return False
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ('{IDENTIFIER_PROPERTY}' = '{','.join(keys)}')")
    return True


def drop_identifier(spark: SparkSession, name: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(name)} UNSET TBLPROPERTIES IF EXISTS ('{IDENTIFIER_PROPERTY}')")


def expired_versions(log: DataFrame, dataset_col: str, version_col: str, cutoff,
                     keep: int = 50) -> DataFrame:
    """Versions dated before ``cutoff`` and outside the newest ``keep`` of their dataset.

    ``log`` holds one row per stored version; the window runs over that
    catalogue of versions, not over the data they contain.
    """
    w = Window.partitionBy(dataset_col).orderBy(F.col(version_col).desc())
    ranked = log.withColumn("newest_rank", F.row_number().over(w))
    return ranked.where((F.col("newest_rank") > keep) & (F.col(version_col) < F.lit(cutoff)))


# ----------------------------------------------------------------- working copies


class PublishRefused(RuntimeError):
    """The main table changed after the working copy was taken."""


def stage_changes(spark: SparkSession, table: str, copy_name: str, change: Callable[[DataFrame], DataFrame],
                  location: str) -> DataFrame:
    """Creates a named working copy of ``table`` with ``change`` applied; main is untouched.

    The copy records the main table's version it was taken from.
    """
    base = table_version(spark, table)
    changed = change(read_table(spark, table))
    create_table_as(changed, copy_name, location, if_not_exists=False,
                    properties={"quarry.base-table": table, "quarry.base-version": str(base)})
    return read_table(spark, copy_name)


def audit_changes(spark: SparkSession, table: str, copy_name: str) -> DataFrame:
    """Rows only in the copy (``added``) and only in main (``removed``), repeats respected.

    Both tables are tagged, unioned and counted per distinct whole row in one
    aggregation (one shuffle); a row whose counts differ is emitted as many
    times as the difference.
    """
    main = read_table(spark, table)
    copy = read_table(spark, copy_name).select(*main.columns)
    tagged = main.withColumn("__main", F.lit(1)).withColumn("__copy", F.lit(0)).unionByName(
        copy.withColumn("__main", F.lit(0)).withColumn("__copy", F.lit(1))
    )
    counts = tagged.groupBy(*main.columns).agg(F.sum("__main").alias("__m"), F.sum("__copy").alias("__c"))
    diff = counts.where(F.col("__m") != F.col("__c")).select(
        *main.columns,
        F.when(F.col("__c") > F.col("__m"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("__c") - F.col("__m")).cast("int").alias("__times"),
    )
    return diff.select(*main.columns, "change", F.explode(F.array_repeat(F.lit(1), F.col("__times"))).alias("__r")) \
        .drop("__r")


def publish_changes(spark: SparkSession, table: str, copy_name: str) -> DataFrame:
    """Makes main take on the working copy's rows, unless main changed since the copy was taken."""
    props = table_properties(spark, copy_name)
    base = int(props.get("quarry.base-version", "-1"))
    if table_version(spark, table) != base:
        raise PublishRefused(f"{table} changed since {copy_name} was staged")
    copy = read_table(spark, copy_name)
    rewrite_table(spark, table, copy)
    return read_table(spark, table)
