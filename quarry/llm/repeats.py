"""Removes word passages that already stood earlier in the corpus.

Two passes over the text. The first counts word windows in count-min sketches, one per task, merged by
addition; a sketch never counts too little. The second takes up only windows whose estimate is above
one and settles those exactly, by grouping equal windows and finding the first place of each. To keep
the sketch small, a window is counted through its anchor, the smallest hashed run of ``ANCHOR`` words in
it: equal windows have equal anchors, so an anchor's count is at least the window's.

Windows travel between tasks as plain rows, dealt by their hash, so their number follows the text and
not the number of tasks. Each task sends only the first place it has seen of a window, so a passage that
stands in a third of all documents costs one row per task, not one per document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import checkpointed, read

#: Words in a window, and in the run that stands for it in the sketch.
WINDOW = 20
ANCHOR = 8
#: Least and greatest number of counters in each of the sketch's two rows, as powers of two. The greatest takes 256 MB
#: when merged. Too few counters cost time, never a repeat.
SKETCH_BITS = (16, 30)
#: Bytes of text for each counter: some seven counters for every anchor.
COUNTED = 8
#: The sketch is merged in this many slices.
SLICES = 64
#: Bytes of text taken up at a time.
CHUNK = 4_000_000
#: Windows a task gathers before it sends their first places on.
GATHERED = 4_000_000
#: Rows in a batch that a task sends.
SENT = 50_000

#: A random value for each byte and an odd base, for the hashes of words.
_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(values: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of every run of ``length`` values, built from runs of half the length."""
    if length == 1:
        return values
    half = length // 2
    left = _runs(values, half, factor)
    right = left if length == 2 * half else _runs(values, length - half, factor)
    n = len(values) - length + 1
    return _mixed(left[:n] * np.uint64(factor) + right[half:half + n])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``CHUNK`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK, "right")))
            yield batch.slice(at, stop - at)
            at = stop


@cache
def _powers(factor: int) -> np.ndarray:
    """``factor`` to the power of every place in a piece of text, modulo 2^64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(2 * CHUNK, factor, np.uint64)])


def _hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some text start, and a 64-bit hash of each: a polynomial of its bytes' values."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.r_[True, space, True].view(np.int8)))
    starts, stops = edge[::2], edge[1::2]
    if len(starts) and stops[-1] - starts[-1] > CHUNK:  # a word longer than a piece of text can only be its last
        digest = hashlib.blake2b(data[starts[-1]:stops[-1]].tobytes(), digest_size=8).digest()
        return starts, np.append(_hashed_words(data[:starts[-1]])[1], np.uint64(int.from_bytes(digest)))
    total = np.r_[np.uint64(0), np.cumsum(_VALUES[data] * _powers(_BASE)[:len(data)], dtype=np.uint64)]
    shifted = (total[stops] - total[starts]) * _powers(pow(_BASE, -1, 1 << 64))[starts]
    return starts, _mixed(shifted + (stops - starts).astype(np.uint64))


def _word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in a row, and the number of words of each text."""
    raw = [(t or "").encode() for t in texts]
    whole = b" ".join([*raw, b""])
    starts, hashes, at = [], [], 0
    while at < len(whole):
        space = _SPACE.search(whole, at + CHUNK)
        stop = space.end() if space else len(whole)
        found = _hashed_words(np.frombuffer(whole[at:stop], np.uint8))
        starts.append(found[0] + at)
        hashes.append(found[1])
        at = stop
    ends = np.cumsum([len(r) + 1 for r in raw])
    return np.concatenate(hashes), np.diff(np.r_[0, np.searchsorted(np.concatenate(starts), ends)])


def _sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``span`` neighbouring values."""
    reach = 1
    while reach * 2 <= span:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = span - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``ANCHOR`` words, and for every window the smallest of those in it."""
    runs = _runs(words, ANCHOR, 0x2545F4914F6CDD1D)
    return runs, _sliding(runs, WINDOW - ANCHOR + 1, np.minimum)


def _whole_windows(counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts laid end to end: which windows lie in one text, and the text and first word of each of those."""
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    inside = text[:total - WINDOW + 1] == text[WINDOW - 1:]
    text = text[:total - WINDOW + 1][inside]
    return inside, text, np.flatnonzero(inside) - first[text]


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """An anchor's counter in each row of the sketch."""
    anchors = _mixed(anchors)  # being the smallest of several, they are not spread evenly
    return (anchors >> np.uint64(64 - bits)).astype(np.int64), (anchors & np.uint64((1 << bits) - 1)).astype(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The task's sketch in sparse form: per slice the counters in use, those above one listed twice."""
    def sparse(anchors: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate(anchors)
        cells = np.concatenate([_cells(found, bits)[0], _cells(found, bits)[1] + (1 << bits)])
        cells.sort()
        third = np.r_[False, False, cells[2:] == cells[:-2]]
        cells = cells[~third]
        width = (2 << bits) // SLICES
        cuts = np.searchsorted(cells, np.arange(SLICES + 1) * width)
        rows = [(i, (cells[a:b] - i * width).astype(np.uint32).tobytes())
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                          pa.array([r[1] for r in rows], pa.binary())], names=["slice", "cells"])

    held, size = [], 0
    for batch in _pieces(batches):
        words, counts = _word_hashes(batch.column("text").to_pylist())
        if len(words) < WINDOW:
            continue
        runs, anchors = _anchors(words)
        anchors[~_whole_windows(counts, len(words))[0]] = 0
        # A run counts once for its place, if it is the anchor of any of the windows around it.
        around = np.pad(anchors, WINDOW - ANCHOR)
        held.append(runs[_sliding(around, WINDOW - ANCHOR + 1, np.maximum) == runs])
        size += len(held[-1])
        if size > GATHERED:
            yield from sparse(held)
            held, size = [], 0
    if held:
        yield from sparse(held)


def _merged(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Adds up the sketches slice by slice; gives one bit per counter, set if it is above one."""
    width = (2 << bits) // SLICES
    counters: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counter = counters.setdefault(part, np.zeros(width, np.uint8))
            found, times = np.unique(np.frombuffer(cells, np.uint32), return_counts=True)
            counter[found] = np.minimum(counter[found] + times, 2)
    for part, counter in counters.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array(
            [np.packbits(counter > 1, bitorder="little").tobytes()], pa.binary())], names=["slice", "cells"])


def fitting_bits(texts: DataFrame) -> int:
    """The size of the sketch that suits the amount of text, within ``SKETCH_BITS``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max((size // COUNTED).bit_length(), SKETCH_BITS[0]), SKETCH_BITS[1])


def repeated_counters(texts: DataFrame, bits: int) -> np.ndarray:
    """The merged sketch as one bit per counter. Its size depends on ``bits`` alone."""
    schema = "slice int, cells binary"
    sparse = texts.select("text").mapInArrow(lambda b: _sketched(b, bits), schema)
    whole = np.zeros((2 << bits) // 8, np.uint8)
    step = len(whole) // SLICES
    for row in sparse.repartition(SLICES, "slice").mapInArrow(lambda b: _merged(b, bits), schema).collect():
        whole[row["slice"] * step:(row["slice"] + 1) * step] = np.frombuffer(row["cells"], np.uint8)
    return whole


#: A window and where it starts (128 bits of hash tell windows apart).
WINDOW_TYPE = np.dtype([("hash", "<i8"), ("check", "<i8"), ("id", "<i8"), ("text", "<i8"), ("start", "<i4")])
#: A stretch of repeated words, from ``start`` up to ``stop``.
STRETCH_TYPE = np.dtype([("id", "<i8"), ("text", "<i8"), ("start", "<i4"), ("stop", "<i4")])
#: Rows on their way to others of the same hash: windows, whose ``stop`` is 0, and stretches that are settled already.
SENT_SCHEMA = "hash long, check long, id long, text long, start int, stop int"
STRETCH_SCHEMA = "id long, text long, start int, stop int"


def _batches(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), SENT):
        part = rows[at:at + SENT]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(part[n])) for n in rows.dtype.names], names=rows.dtype.names)


def _rows(batch: pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    rows = np.empty(batch.num_rows, kind)
    for name in kind.names:
        rows[name] = batch.column(name).to_numpy()
    return rows


def _changes(rows: np.ndarray, *names: str) -> np.ndarray:
    """Which rows differ from the one before in any of ``names``; the first always does."""
    return np.r_[True, np.logical_or.reduce([rows[n][1:] != rows[n][:-1] for n in names])][:len(rows)]


def _split_first(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of sorted windows are the first place of theirs, and which are later places. A place counts once."""
    opens = _changes(rows, "hash", "check")
    first = rows[np.flatnonzero(opens)[np.cumsum(opens) - 1]] if len(rows) else rows
    return opens, np.logical_or.reduce([rows[n] != first[n] for n in ("id", "text", "start")])


def _stretches(rows: np.ndarray) -> np.ndarray:
    """The words that windows cover."""
    out = np.empty(len(rows), STRETCH_TYPE)
    for name in ("id", "text", "start"):
        out[name] = rows[name]
    out["stop"] = out["start"] + WINDOW
    return _united(out[np.lexsort((out["start"], out["text"], out["id"]))])


def _united(rows: np.ndarray) -> np.ndarray:
    """Stretches sorted by text and start, with those that touch made one."""
    if not len(rows):
        return rows
    text = np.cumsum(_changes(rows, "id", "text"))
    reach = np.maximum.accumulate((text << 32) + rows["stop"])
    opens = np.flatnonzero(np.r_[True, (text[1:] << 32) + rows["start"][1:] > reach[:-1]])
    out = rows[opens]
    out["stop"] = reach[np.r_[opens[1:], len(rows)] - 1] & 0xFFFFFFFF
    return out


def _candidates(batches: Iterator[pa.RecordBatch], bits: int, sketch) -> Iterator[pa.RecordBatch]:
    """Windows that may be repeated. Repeats within the task are settled at once and sent as stretches of words."""
    above = sketch.value

    def sent(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(held)
        order = np.lexsort([rows[n] for n in reversed(rows.dtype.names)])
        first, later = _split_first(rows[order])
        # In the order of the texts, so that neighbouring rows compress well.
        for batch in _batches(rows[np.sort(order[first])]):
            yield batch.append_column("stop", pa.array(np.zeros(batch.num_rows, np.int32)))
        for batch in _batches(_stretches(rows[order[later]])):
            spread = _mixed(batch.column("text").to_numpy().view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(spread), pa.array(spread), *batch.columns],
                                             names=["hash", "check", *batch.schema.names])

    held, size = [], 0
    for batch in _pieces(batches):
        texts = batch.column("text").to_pylist()
        words, counts = _word_hashes(texts)
        if len(words) < WINDOW:
            continue
        inside, text, start = _whole_windows(counts, len(words))
        anchors = _anchors(words)[1][inside]
        one, two = _cells(anchors, bits)
        two = two + (1 << bits)
        maybe = ((above[one >> 3] >> (one & 7).astype(np.uint8)) & (above[two >> 3] >> (two & 7).astype(np.uint8)) & 1) > 0
        if not maybe.any():
            continue
        rows = np.empty(int(maybe.sum()), WINDOW_TYPE)
        rows["hash"] = _runs(words, WINDOW, 0x9E3779B97F4A7C15)[inside][maybe].view(np.int64)
        rows["check"] = _runs(words, WINDOW, 0xD6E8FEB86659FD93)[inside][maybe].view(np.int64)
        rows["id"] = batch.column("id").to_numpy(zero_copy_only=False)[text[maybe]]
        rows["text"] = batch.column("text_key").to_numpy(zero_copy_only=False)[text[maybe]]
        rows["start"] = start[maybe]
        held.append(rows)
        size += len(rows)
        if size > GATHERED:
            yield from sent(held)
            held, size = [], 0
    if held:
        yield from sent(held)


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the first places that the tasks have seen of each window, sorted; all but the very first are repeats."""
    first = np.empty(0, WINDOW_TYPE)  # of the last window so far, which may go on in the next batch
    for batch in batches:
        open_yet = batch.column("stop").to_numpy() == 0
        yield from _batches(_rows(batch, STRETCH_TYPE)[~open_yet])
        rows = np.concatenate([first, _rows(batch, WINDOW_TYPE)[open_yet]])
        opens, later = _split_first(rows)
        first = rows[opens][-1:]
        yield from _batches(_stretches(rows[later]))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the words to remove, as first and last-plus-one word of each stretch. Rows come sorted by text."""
    def listed(rows: np.ndarray) -> pa.RecordBatch:
        rows = _united(rows)
        heads = np.flatnonzero(_changes(rows, "id", "text"))
        flat = np.stack([rows["start"], rows["stop"]], axis=1).reshape(-1)
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["id"][heads]), pa.array(rows["text"][heads]), pa.ListArray.from_arrays(
                pa.array(np.r_[heads, len(rows)] * 2, pa.int32()), pa.array(flat))], names=["id", "text_key", "spans"])

    held = []
    for batch in batches:
        rows = _rows(batch, STRETCH_TYPE)
        heads = np.flatnonzero(_changes(rows, "id", "text"))
        if held and (rows["id"][:1] != held[-1]["id"][-1:] or rows["text"][:1] != held[-1]["text"][-1:]).any():
            yield listed(np.concatenate(held))
            held = []
        if len(heads) > 1:  # all texts but the last are complete
            yield listed(np.concatenate([*held, rows[:heads[-1]]]))
            held, rows = [], rows[heads[-1]:]
        if len(rows):
            held.append(rows)
    if held:
        yield listed(np.concatenate(held))


_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def removed_words(text: str | None, spans: list[int] | None) -> tuple[int, int, str]:
    """A text's number of words, how many of them lie in ``spans``, and the others joined by one space."""
    words = _WORD.findall(text or "")
    kept, at = [], 0
    for start, stop in zip((spans or [])[::2], (spans or [])[1::2]):
        kept += words[at:start]
        at = stop
    kept += words[at:]
    return len(words), len(words) - len(kept), " ".join(kept)


def without_words(text: str | None, spans: list[int] | None) -> str | None:
    """A text without the words in ``spans`` and the white space before them; all else stays as it is."""
    if text is None or spans is None or not len(spans):
        return text
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, stop in zip(spans[::2], spans[1::2]):
        kept.append(text[at:words[start - 1][1]] if start else "")
        at = words[stop - 1][1]
    kept.append(text[at:])
    return "".join(kept).lstrip() if spans[0] == 0 else "".join(kept)


def repeated_spans(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sketch_bits: int | None = None) -> DataFrame:
    """``frame`` with ``spans``: the stretches of words that a window covers which also starts earlier.

    Earlier means in a text with a smaller id, or before it in the same text. ``spans`` lists the first
    word and the one after the last, stretch by stretch; NULL if there are none. NULL ids come last, texts
    of equal ids in the order of their hash; repeated rows (equal id and text) count as one text, which
    keeps its own words. The sketch grows with the text unless ``sketch_bits`` fixes its size. Texts shorter than a window, empty and NULL texts have no spans. A column named
    ``spans`` is replaced.
    """
    spark = frame.sparkSession
    number = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    texts = frame.select(number.alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    bits = sketch_bits or fitting_bits(texts)
    sketch = spark.sparkContext.broadcast(repeated_counters(texts, bits))
    windows = texts.mapInArrow(lambda b: _candidates(b, bits, sketch), SENT_SCHEMA).repartition("hash").sortWithinPartitions(
        "hash", "check", "id", "text", "start")
    repeats = windows.mapInArrow(_settled, STRETCH_SCHEMA).repartition("id", "text").sortWithinPartitions("id", "text", "start")
    found = checkpointed(repeats.mapInArrow(_spans, "id long, text_key long, spans array<int>")).alias("found")
    rows = frame.drop("spans").alias("rows")
    same = (F.coalesce(F.col(f"rows.{id_col}").cast("long"), F.lit((1 << 63) - 1)) == F.col("found.id")) & (
        F.xxhash64(f"rows.{text_col}") == F.col("found.text_key"))
    return rows.join(found, same, "left").select("rows.*", "found.spans")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [removed_words(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([hashlib.sha256(r[2].encode()).hexdigest() for r in rows], pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def run_remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of words, how many stood earlier in 20-word windows, and a digest of the rest."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return repeated_spans(documents).mapInArrow(
        _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the passages that stood earlier; lines and spacing of what is left stay as they are.

    ``n_chars``, if there is such a column, counts the new text. Every row stays, also one left empty.
    """
    shorter = F.udf(without_words, "string", useArrow=True)
    cut = repeated_spans(docs).withColumn("text", shorter("text", "spans"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("spans").isNotNull(), F.length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)
