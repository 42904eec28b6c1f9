"""Building blocks for file-stream jobs: sources, checkpointed sinks for each output mode, run reports.

Every sink is restart-safe:

* append mode writes to a Parquet folder through Spark's file sink, whose
  commit log makes each micro-batch land exactly once;
* complete mode writes each batch's full result to its own folder
  ``<path>/batch=<id>`` (a replayed batch overwrites its own folder), and the
  result is the folder of the newest batch;
* update mode appends each batch's changed keys under ``<path>/batch=<id>``
  (again overwritten on replay), and the result is the newest row per key,
  found by a grouped aggregation.

Streams run with ``availableNow`` triggers by default: every file present at
start is processed, in bounded micro-batches, and the query stops; running again
later resumes from the checkpoint and only sees new files.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.files import decoded_path

log = logging.getLogger(__name__)


# ----------------------------------------------------------------- sources


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                pattern: str | None = None, max_files: int | None = None, recursive: bool = False,
                options: dict | None = None, max_bytes: int | None = None) -> DataFrame:
    """New files of ``folder`` as an unbounded table with a declared schema (never inferred).

    ``pattern`` keeps only files or folders of ``folder`` whose names match a glob, so a table may be one
    file or a folder of part files; ``max_files`` bounds the files per micro-batch, ``max_bytes`` their size (give
    one of them). Every batch has a fixed cost for each partition of the state, so stateful jobs bound the size: many
    small files then make no more batches than a few large ones.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(f"{folder.rstrip('/')}/{pattern}" if pattern else folder)


def text_file_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                     name_col: str = "file_name") -> DataFrame:
    """Lines of new text files below ``folder``, with each file's path relative to ``folder``."""
    root = qualified(spark, folder).rstrip("/") + "/"
    lines = file_stream(spark, folder, T.StructType([T.StructField("value", T.StringType())]), "text",
                        max_files=max_files, recursive=True)
    path = decoded_path()
    relative = F.when(F.startswith(path, F.lit(root)), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)
    return lines.select(relative.alias(name_col), "value")


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (``file:/...``, ``hdfs://...``) as file metadata reports it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def rate_stream(spark: SparkSession, rows_per_second: int = 1, ramp_seconds: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Generated ``(timestamp, value)`` rows at a fixed rate.

    Under a continuous trigger every partition holds one core for the whole
    run, so keep ``num_partitions`` below the cores available.
    """
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second) \
        .option("rampUpTime", f"{ramp_seconds}s")
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    return reader.load()


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket, in a ``value`` column (for demonstrations; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_sql(stream: DataFrame, view: str, sql: str) -> DataFrame:
    """Runs SQL over a streaming DataFrame registered as a temporary view; the result is a stream."""
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(sql)


# ----------------------------------------------------------------- running


@dataclass(frozen=True)
class RunReport:
    """What one run of a stream did."""

    batches: int
    input_rows: int
    #: Whether any source had something new, be it only a file without rows.
    found_new_input: bool


#: Seconds between looks at a running stream's progress. Spark keeps only the last hundred or so batches' reports.
PROGRESS_SECONDS = 1


def _report(progress: dict) -> RunReport:
    """Sums up the progress reports of one run."""
    moved = any(s["startOffset"] != s["endOffset"] for p in progress.values() for s in p["sources"])
    rows = sum(int(p["numInputRows"]) for p in progress.values())
    return RunReport(batches=len(progress), input_rows=rows, found_new_input=moved or rows > 0)


def _watched(query: StreamingQuery, seconds: float | None) -> dict:
    """Waits for the end of ``query``, ``seconds`` at most, and gathers the report of every batch."""
    progress, stop = {}, None if seconds is None else time.monotonic() + seconds
    while True:
        left = PROGRESS_SECONDS if stop is None else min(PROGRESS_SECONDS, stop - time.monotonic())
        done = left <= 0 or query.awaitTermination(left)
        progress |= {(p["batchId"], p["timestamp"]): p for p in query.recentProgress}
        if done:
            return progress


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _finish(query: StreamingQuery, timeout_seconds: int | None) -> RunReport:
    progress = _watched(query, timeout_seconds)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
    report = _report(progress)
    if not report.found_new_input:
        log.warning("stream %s found no new input in this run", query.name or query.id)
    return report


def run_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
               partition_by: Sequence[str] = (), timeout_seconds: int | None = None,
               name: str | None = None) -> RunReport:
    """Appends every new row of ``df`` to the Parquet folder ``path`` exactly once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _finish(_trigger(writer, trigger).start(), timeout_seconds)


def run_complete(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 timeout_seconds: int | None = None) -> RunReport:
    """Writes the whole aggregate after every batch to ``<path>/batch=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _finish(_trigger(writer, trigger).start(), timeout_seconds)


def run_update(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
               timeout_seconds: int | None = None) -> RunReport:
    """Appends the keys updated by each batch, tagged with the batch id, under ``path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _finish(_trigger(writer, trigger).start(), timeout_seconds)


def run_per_batch(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  timeout_seconds: int | None = None,
                  summary: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> RunReport:
    """Writes the ``summary`` of each micro-batch's own rows (not cumulative) under ``<path>/batch=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summary(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{path}/batch={batch_id}")

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _finish(_trigger(writer, trigger).start(), timeout_seconds)


def run_to_memory(df: DataFrame, name: str, trigger: dict, seconds: int, checkpoint: str) -> RunReport:
    """Runs a stream into an in-memory table named ``name`` for ``seconds`` (demonstrations, tests).

    Works with continuous triggers (``{"continuous": "3 seconds"}``) as well as
    micro-batch ones.
    """
    query = (
        df.writeStream.format("memory").queryName(name).outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
    progress = _watched(query, seconds)
    query.stop()
    return _report(progress)


# ----------------------------------------------------------------- reading results


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_complete(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest full result written by :func:`run_complete` (empty before any batch)."""
    ids = _batch_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={ids[-1]}")


def _snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}_snapshots")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith("upto="))


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest row per key among the batches written by :func:`run_update`.

    When a snapshot exists (see :func:`snapshot_update_log`), only the
    snapshot and the batches after it are read.
    """
    batches, snaps = _batch_ids(spark, path), _snapshot_ids(spark, path)
    if not batches and not snaps:
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField("batch", T.IntegerType())])
    rows = spark.read.schema(full).parquet(path) if batches else spark.createDataFrame([], full)
    if snaps:
        upto = snaps[-1]
        snapshot = spark.read.schema(schema).parquet(f"{path}_snapshots/upto={upto}")
        rows = rows.where(F.col("batch") > upto).unionByName(snapshot.withColumn("batch", F.lit(upto)))
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def snapshot_update_log(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> int | None:
    """Writes the current newest row per key as a snapshot, so later reads skip the older batches.

    The snapshot is a new folder next to the batch log (``<path>_snapshots/upto=<id>``);
    nothing is removed, and the batches it covers can be archived by an operator.
    Returns the last batch id covered, or None when there is nothing to snapshot.
    """
    batches = _batch_ids(spark, path)
    if not batches or (_snapshot_ids(spark, path) or [-1])[-1] >= batches[-1]:
        return None
    latest_per_key(spark, path, keys, schema).write.mode("errorifexists").parquet(
        f"{path}_snapshots/upto={batches[-1]}")
    return batches[-1]


def all_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every per-batch row written by :func:`run_per_batch`, with its ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not _batch_ids(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(T.StructType(full.fields + [T.StructField("batch", T.IntegerType())])) \
        .parquet(path).drop("batch")
