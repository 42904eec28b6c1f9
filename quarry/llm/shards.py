"""Reproducible shuffling of rows into shards with a keyed permutation of their row numbers.

Every row gets a global number, its rank in a content order, so the numbering does not depend on
how the input is split into files or tasks. A Feistel network permutes the numbers ``0 .. n-1``;
shard and slot follow from the permuted number by arithmetic alone. Anyone who knows ``n`` and the
seed can therefore compute where row ``i`` went without looking at the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import checkpointed, read

ROUNDS = 4
#: monotonically_increasing_id() holds the partition above this bit and the row's place in it below.
PARTITION_BIT = 33


def _network(number: Column, left_size: int, right_size: int, seed: int) -> Column:
    """One pass of the alternating Feistel network over ``left_size * right_size`` numbers."""
    def mixed(half: Column, key: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(half, key), F.lit(size))

    def turn(state: Column, key: Column) -> Column:
        left = F.pmod(state["left"] + mixed(state["right"], key, left_size), F.lit(left_size))
        right = F.pmod(state["right"] + mixed(left, key, right_size), F.lit(right_size))
        return F.struct(left.alias("left"), right.alias("right"))

    keys = F.array(*[F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)])
    start = F.struct((number % left_size).alias("left"), F.floor(number / F.lit(left_size)).alias("right"))
    return F.aggregate(keys, start, turn, lambda s: s["left"] + s["right"] * F.lit(left_size))


def permuted(frame: DataFrame, number: str, to: str, n: int, seed: int) -> DataFrame:
    """Adds column ``to``, a permutation of the numbers ``0 .. n-1`` found in column ``number``.

    The network works on the smallest near-square grid that holds ``n`` numbers. It has fewer than
    ``sqrt(n) + 1`` cells to spare; a number that lands on a spare cell walks on along its cycle until
    it lands on a proper one. A walk cannot visit a spare cell twice, so its length is bounded and few
    numbers walk at all.
    """
    left_size = max(1, math.isqrt(max(n - 1, 0)) + 1)
    right_size = max(1, -(-n // left_size))
    spare = left_size * right_size - n
    first = frame.withColumn(to, _network(F.col(number), left_size, right_size, seed))
    if not spare:
        return first
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(spare)), F.col(to), lambda at, _: F.when(at < n, at).otherwise(
        _network(at, left_size, right_size, seed)))
    return first.withColumn(to, F.when(F.col(to) < n, F.col(to)).otherwise(walk))


def numbered(frame: DataFrame, order_by: list[str], to: str) -> tuple[DataFrame, int]:
    """``frame`` with each row's rank (from 0, no gaps) in the order of ``order_by``, and the number of rows.

    Rows are range-partitioned and sorted; each partition is numbered on its own and shifted by the
    sizes of the partitions before it. Rows equal in ``order_by`` are spread by a salt, so a key that
    holds much of the table does not end up in one task. NULLs sort first.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in frame.columns])
    keyed = frame.select(row.alias("row"), *[F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(order_by)],
                         F.xxhash64(F.monotonically_increasing_id()).alias("salt"))
    keys = [*[f"key{i}" for i in range(len(order_by))], "salt"]
    placed = checkpointed(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .select("row", F.monotonically_increasing_id().alias("place")))
    part = F.shiftright("place", PARTITION_BIT)
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())
    starts, n = [], 0
    for p, count in sizes:
        starts.append((p, n))
        n += count
    # One row per partition: as many as the shuffle has tasks, whatever the size of the data.
    shift = frame.sparkSession.createDataFrame(starts, "part long, before long")
    within = F.col("place").bitwiseAND(F.lit((1 << PARTITION_BIT) - 1))
    kept = [c for c in frame.columns if c != to]
    return placed.join(F.broadcast(shift), part == F.col("part")).select(
        *[F.col("row")[c].alias(c) for c in kept], (F.col("before") + within).alias(to)), n


def shuffle_into_shards(frame: DataFrame, n_shards: int, order_by: list[str], seed: int = 0) -> DataFrame:
    """Every row of ``frame`` with its ``shard`` (0 to ``n_shards - 1``) and its ``slot`` in it (from 0, no gaps).

    Shards differ by one row at most. The same rows, seed and number of shards always give the same
    result if ``order_by`` tells different rows apart; rows equal in it may swap places. Rows with
    NULLs are placed like any other, an empty table gives an empty result, and input columns named
    ``shard`` or ``slot`` are replaced.
    """
    rows, n = numbered(frame.drop("shard", "slot"), order_by, "_row_number")
    place = permuted(rows, "_row_number", "_place", n, seed)
    return place.withColumns({"shard": (F.col("_place") % n_shards).cast("int"),
                              "slot": F.floor(F.col("_place") / F.lit(n_shards)).cast("long")}
                             ).drop("_row_number", "_place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard as its own folder of Parquet files, rows in slot order; large shards span several files."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents into eight shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum (NULL counts as empty).
    ``grown_shard`` is NULL: with another number of shards rows are dealt anew.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(documents, 8, ["doc_id", "size", "text_crc32"], seed=20).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
