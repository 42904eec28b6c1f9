"""Text quality scores learned from preference pairs by the Bradley-Terry model.

A pair says that one text is better than another. The model gives each text a strength, a weighted sum
of its features, and the chance that ``a`` beats ``b`` is the logistic function of the difference of
their strengths. The cut between good and bad is a quantile of the strengths: as many labelled texts lie
above it as are good.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import checkpointed, read, smallest_hashes

#: Labelled texts used for fitting, at most.
FITTED = 20_000
#: Preference pairs drawn from them.
PAIRS = 200_000
#: The score at the cut between good and bad.
CUT_SCORE = 0.7

FEATURES = ("short", "very_short", "log_words", "word_length", "upper", "marks", "symbols", "digits", "echoes", "top_word",
            "distinct", "short_words", "repeated_lines", "stops")
_UPPER, _MARKS, _DIGITS = re.compile(r"[A-Z]"), re.compile(r"[!?]"), re.compile(r"[0-9]")
_SYMBOLS = re.compile(r"[#*$%&|<>{}\[\]\\^~=+@_]")


def features(text: str | None) -> list[float]:
    """What the model knows of a text; all shares lie between 0 and 1. NULL counts as empty."""
    text = text or ""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        float(len(words) < 20), float(len(words) < 8), np.log1p(len(words)) / 10, min(sum(map(len, words)) / n / 20, 1),
        len(_UPPER.findall(text)) / size, min(len(_MARKS.findall(text)) / n, 1), min(len(_SYMBOLS.findall(text)) / n, 1),
        len(_DIGITS.findall(text)) / size, sum(map(str.__eq__, words, words[1:])) / n,
        max(counts.values(), default=0) / n, len(counts) / n, sum(c for w, c in counts.items() if len(w) <= 3) / n,
        1 - len(set(lines)) / max(len(lines), 1), (text.count(". ") + text.count(".\n") + text.endswith(".")) / n,
    ]


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([features(t) for t in batch.column("text").to_pylist()], float).reshape(-1, len(FEATURES))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(values[:, i]) for i in range(len(FEATURES)))],
            names=[*batch.schema.names[:-1], *FEATURES])


def featured(frame: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and the features of each text."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.select(*keys).schema)
    return frame.select(*keys, F.col(text_col).alias("text")).mapInArrow(
        _with_features, schema + "".join(f", {name} double" for name in FEATURES))


@dataclass(frozen=True)
class Model:
    """Weights of the features, the strength at the cut, and how steeply scores rise around it."""

    weights: np.ndarray
    cut: float
    slope: float

    def score(self) -> F.Column:
        """The score as an expression over the feature columns: 0 to 1, ``CUT_SCORE`` at the cut."""
        strength = F.lit(0.0)
        for name, weight in zip(FEATURES, self.weights.tolist()):
            strength = strength + F.col(name) * weight
        at_cut = float(np.log(CUT_SCORE / (1 - CUT_SCORE)))
        return 1 / (1 + F.exp(-(self.slope * (strength - self.cut) + at_cut)))


def fit(values: np.ndarray, good: np.ndarray, seed: int = 0) -> Model:
    """Learns from texts' features and whether each is good. With one kind of label only, all weights are 0."""
    if good.all() or not good.any():
        return Model(np.zeros(values.shape[1]), -1.0 if good.any() or not len(good) else 1.0, 1.0)
    rng = np.random.default_rng(seed)
    scale = values.std(axis=0)
    scaled = values / np.where(scale > 0, scale, 1)
    winners, losers = (scaled[rng.choice(np.flatnonzero(of), PAIRS)] for of in (good, ~good))
    difference, weights = winners - losers, np.zeros(values.shape[1])
    for _ in range(30):  # Newton's method on the logistic loss of the differences, lightly damped
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (chance - 1) / PAIRS + 1e-4 * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / PAIRS
        weights -= np.linalg.solve(curve + 1e-4 * np.eye(len(weights)), slope)
    strengths = scaled @ weights
    return Model(weights / np.where(scale > 0, scale, 1), float(np.quantile(strengths, 1 - good.mean())), 1.0)


def scored(frame: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "quality") -> DataFrame:
    """``id_col``, ``score`` and ``predicted`` (1 from ``CUT_SCORE`` up) of every text.

    ``labels`` gives 1 or 0 for some ids. Of more than ``FITTED`` labelled texts those with the smallest
    hashes of their ids are used for fitting; all texts are scored. NULL labels and ids are left out of
    the fitting. Repeated rows are scored alike; an empty table gives no rows.
    """
    known = checkpointed(featured(frame, [id_col], text_col))
    labelled = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).alias("_label")).join(known, id_col)
    chosen = smallest_hashes(labelled, id_col, FITTED).toPandas()
    model = fit(chosen[list(FEATURES)].to_numpy(float), chosen["_label"].to_numpy() == 1)
    return known.select(id_col, model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= CUT_SCORE).cast("int"))


def run_score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. A quarter of the ids is held out: their labels are never looked at."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read(spark, folder, "labels").where(~held_out)
    return scored(read(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
