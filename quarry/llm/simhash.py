"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

A fingerprint has 64 bits. Two that differ in at most 4 are found without comparing all pairs: cut
into five parts, at least one part is untouched, and of two 23-bit segments taken from the other four
parts one has at most 2 errors. The untouched part together with a codeword near that segment is a key
that both fingerprints share. Equal keys meet in a join, which verifies the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.golay import LENGTH, near_codewords
from quarry.llm.tables import checkpointed, read

SHINGLE = 4
MAX_DISTANCE = 4
SEED = 42
#: Widths of the five parts of a fingerprint.
PARTS = (13, 13, 13, 13, 12)

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half the hashes of its word shingles, repeats
    included. Texts with fewer words than a shingle are one shingle; without words the fingerprint is 0."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:count - 1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), "<u8", count)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, count, 65536):
        set_bits += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t, shingle) for t in batch.column("text").to_pylist()), np.uint64,
                             batch.num_rows)
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(prints.view(np.int64))],
                                         names=[*batch.schema.names[:-1], "print"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fuzzy key of every fingerprint."""
    for batch in batches:
        prints = batch.column("print").to_numpy(zero_copy_only=False)
        bits = prints.view(np.uint64)
        shift = 0
        for part, width in enumerate(PARTS):
            exact = ((bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)
            high = np.uint64(shift + width)
            above = bits >> high if high < 64 else np.zeros_like(bits)
            rest = (bits & np.uint64((1 << shift) - 1)) | (above << np.uint64(shift))
            for half in range(2):
                segment = ((rest >> np.uint64(half * LENGTH)) & np.uint64((1 << LENGTH) - 1)).astype(np.int64)
                near = near_codewords(segment)
                row, column = np.nonzero(near >= 0)
                key = ((np.int64(part * 2 + half) << 25) | (exact[row] << 12)) | near[row, column]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row])], names=["key", "print"])
            shift += width


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a negative number numpy would count the absolute value


def spanning_links(prints: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of at most ``most`` bits that connect all of ``prints`` that such links connect, one per fingerprint.

    A search from fingerprint to fingerprint: those reached leave the set that is still compared, so a
    dense group of copies costs little more than one comparison each.
    """
    links, left = [], prints
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = front[0]
            reached = _distance(left, near) <= most
            if reached.any():
                new = left[reached]
                links.append((np.full(len(new), near), new))
                front = np.concatenate([front, new])
                left = left[~reached]
            front = front[1:]
    return links


def _verified(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that share a key; rows come sorted by key, a key may span batches."""
    def out(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def linked(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        small = np.repeat(sizes <= 8, sizes)
        k, p = keys[small], prints[small]
        for step in range(1, 8):  # small groups: compare each row with the next ones of its key
            if len(k) <= step:
                break
            hit = (k[step:] == k[:-step]) & (_distance(p[step:], p[:-step]) <= most)
            if hit.any():
                yield out(p[:-step][hit], p[step:][hit])
        for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
            for a, b in spanning_links(prints[start:start + size], most):
                yield out(a, b)

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        if not len(keys):
            continue
        if held and keys[0] == keys[-1] == held[0][0][-1]:
            held.append((keys, prints))
            continue
        cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if cut:
            parts = [*held, (keys[:cut], prints[:cut])]
            yield from linked(np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts]))
            held = []
        elif held and held[0][0][-1] != keys[0]:
            yield from linked(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))
            held = []
        held.append((keys[cut:], prints[cut:]))
    if held:
        yield from linked(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))


def fingerprint_groups(prints: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """``node`` and ``root`` for each fingerprint (column ``print``) that is linked to another one."""
    if not 0 <= most <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances of 0 to {MAX_DISTANCE} bits")
    keys = prints.select("print").distinct().mapInArrow(_keys, "key long, print long")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = keys.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _verified(batches, most), "a long, b long")
    return connected_components(links)


def near_duplicates(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text", keys: tuple[str, ...] = (),
                    shingle: int = SHINGLE, most: int = MAX_DISTANCE) -> DataFrame:
    """``id_col``, ``keys``, ``print`` (the fingerprint) and ``component_id`` of every row.

    Rows whose fingerprints are linked, directly or through others, by at most ``most`` differing bits
    share a component, named by its smallest id. NULL and empty texts have fingerprint 0 and are linked
    like any other. A NULL id names no component unless all ids in it are NULL. Repeated rows each
    appear in the result; an empty table gives none.
    """
    columns = [id_col, *keys]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.select(*columns).schema)
    prints = checkpointed(frame.select(*columns, F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _fingerprints(batches, shingle), f"{schema}, print long"))
    groups = fingerprint_groups(prints, most)
    rooted = prints.groupBy("print").agg(F.min(id_col).alias("least")).join(
        groups.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.join(named, "root").select("print", "component_id")
    return prints.join(components, "print").select(*columns, "print", "component_id")


def run_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest id, NULL ids last.

    Of rows with that same id the one with the smallest text hash stays, and one of exact repeats.
    """
    rows = near_duplicates(docs.select("doc_id", F.xxhash64("text").alias("_text"), "text"), keys=("_text",))
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_text")
    kept = rows.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("print")).alias("alone")).agg(
        F.min(rank).alias("first")).select(F.col("first.doc_id").alias("_first_id"), F.col("first._text").alias("_text"))
    marked = docs.withColumn("_text", F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(kept["_first_id"]) & (marked["_text"] == kept["_text"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text")
