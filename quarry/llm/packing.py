"""Packs tokenised documents into training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full windows. What is left of each document, one
piece shorter than a sequence, goes from the longest to the shortest into the open sequence with the
least room that still holds it. A segment tree over the amounts of room finds that sequence.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import checkpointed, read

SEQUENCE = 1024
#: Ends every document.
END_ID = 0
#: Pieces packed together: enough to leave nearly no room, few enough for one task.
GROUP = 100_000
#: How the byte-level vocabularies cut texts apart before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file of the tokenizers library, once for each Python process.

    Gives the same ids as that library, several times as fast. The ids have to be in the order of the merges.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    merges = [m if isinstance(m, str) else " ".join(m) for m in saved["model"]["merges"]]
    vocabulary, byte_of = saved["model"]["vocab"], _bytes_of_letters()
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    if any(vocabulary[m.replace(" ", "")] != 256 + i for i, m in enumerate(merges)):
        raise ValueError(f"{path}: ids are not in the order of the merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def encoded(text: str, path: str) -> np.ndarray:
    """The ids of a text. A special token's own text becomes that token."""
    return encoder(path).encode_to_numpy(text, allowed_special="all")


def _cut(batches: Iterator[pa.RecordBatch], path: str, length: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Each document's full windows and what is left of it."""
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * length
    for batch in batches:
        row, start, size, crc, total, ids = [], [], [], [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            data = encoded(text or "", path).astype("<u4").tobytes() + end
            for at in range(0, len(data), width):
                piece = data[at:at + width]
                row.append(i)
                start.append(at // 4)
                size.append(len(piece) // 4)
                crc.append(zlib.crc32(piece))
                total.append(len(data) // 4)
                if with_ids:
                    ids.append(np.frombuffer(piece, "<i4"))
        arrays = [c.take(pa.array(row, pa.int64())) for c in batch.columns[:-1]]
        names = batch.schema.names[:-1] + ["start", "length", "ids_crc32", "doc_tokens"]
        arrays += [pa.array(x, pa.int64()) for x in (start, size, crc, total)]
        if with_ids:
            arrays.append(pa.array(ids, pa.list_(pa.int32())))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def token_pieces(frame: DataFrame, tokenizer: str, keys: list[str], text_col: str = "text",
                 length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """``keys``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if asked for, ``ids`` of every piece.

    Every text, also a NULL or empty one, ends with id 0 and so has at least one piece.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.select(*keys).schema)
    schema += ", start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return frame.select(*keys, F.col(text_col).alias("text")).mapInArrow(
        lambda b: _cut(b, tokenizer, length, with_ids), schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; ``lengths`` come in falling order, none over ``capacity``.

    Leaf ``r`` of the tree tells whether a sequence with room ``r`` is open, an inner node whether any
    leaf below it does.
    """
    leaves = 1 << capacity.bit_length()
    tree = bytearray(2 * leaves)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def mark(room: int, there: int) -> None:
        node = leaves + room
        tree[node] = there
        while node > 1:
            node //= 2
            tree[node] = tree[2 * node] | tree[2 * node + 1]

    for i, size in enumerate(lengths.tolist()):
        node = leaves + size
        while node > 1 and not tree[node]:  # up until a subtree to the right holds an open sequence
            while node & 1 and node > 1:
                node //= 2
            node = node + 1 if node > 1 else 1
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            at = open_with[room].pop()
            if not open_with[room]:
                mark(room, 0)
        else:
            room, at, used = capacity, used, used + 1
        sequence[i], offset[i] = at, capacity - room
        if room > size:
            if not open_with[room - size]:
                mark(room - size, 1)
            open_with[room - size].append(at)
    return sequence, offset


def _packed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Packs the pieces of one partition, which come in falling order of length."""
    table = pa.Table.from_batches(list(batches))
    if not table.num_rows:
        return
    sequence, offset = best_fit(table.column("length").to_numpy(), length)
    first = TaskContext.get().partitionId() << 33
    for name, values in (("sequence_id", sequence + first), ("offset", offset)):
        table = table.append_column(name, pa.array(values))
    yield from table.to_batches(10_000)


def packed(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each: no sequence is longer than ``length``, and its
    pieces follow each other without gaps.

    Pieces are dealt at random into groups of about ``GROUP``, each packed on its own, so the number of
    tasks grows with the corpus. Repeated rows are packed like others; an empty table gives no rows.
    """
    stored = checkpointed(pieces)
    groups = max(1, round(stored.count() / GROUP))
    columns = [F.col(f"`{c}`") for c in stored.columns]
    spread = stored.select(*columns, F.pmod(F.xxhash64(*[c for c, t in stored.dtypes if t != "array<int>"],
                                                       F.monotonically_increasing_id()), F.lit(groups)).alias("_group"))
    ordered = spread.repartitionById(groups, F.col("_group").cast("int")).sortWithinPartitions(F.desc("length")).drop("_group")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    return ordered.mapInArrow(lambda b: _packed(b, length), f"{schema}, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences as rows to train on: ``sequence_id`` and ``ids``, from pieces that carry their ids."""
    return pieces.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))


def _pack_documents(documents: DataFrame) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(token_pieces(documents, path, ["doc_id"])).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 1,024 tokens."""
    return _pack_documents(read(spark, folder, "documents"))


def pack_kept_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same for the documents that earlier steps have kept."""
    return _pack_documents(docs)
