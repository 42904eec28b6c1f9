"""Hard negatives for contrastive training: rows of another label that lie close to an anchor, but not too close.

Searches are exact. Anchors are served in blocks of bounded size, each against all rows. Within a block,
anchors that point in similar directions form a cluster and share one list: the rows at hand, sorted once by
the highest score that any member of the cluster could reach with them, as the angle to the cluster's centre
tells. Each anchor walks that list until the next row can't enter its result any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import checkpointed

#: Anchors per block: with 1,000 components each, a block is 130 MB.
BLOCK_ANCHORS = 16384
#: Rows of a shared list, and anchors of a cluster, that are scored at a time.
STRIDE = 1024
TOGETHER = 64
#: Whole numbers up to this size are exact as 64-bit floats, in any order of summation.
EXACT = 2 ** 53
FOUND = "anchor long, band int, id long, score long"
#: Best rows before any was seen: see ``_best``.
NOTHING = np.empty((3, 0), dtype="int64")


@dataclass(frozen=True)
class Search:
    """Anchors and the scores they look for: per anchor some bands, each from ``low`` to ``high``, bounds included."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter lists are continued with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[rows, np.arange(len(rows)) - starts] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of whole numbers, exact at any size."""
    if exact:
        return anchors @ rows.T
    return (anchors.astype(object) @ rows.T.astype(object)).astype(np.int64)


def clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions of cluster centres, each vector's cluster, and each cluster's widest angle.

    Centres are chosen one by one, each the vector farthest from those before, which keeps the widest angle
    within twice the least possible. There are as many clusters as members in each, on average.
    """
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors / np.where(norms == 0, 1, norms)[:, None]
    chosen, best = [0], units @ units[0]
    nearest = np.zeros(len(units), dtype=int)
    for number in range(1, int(np.sqrt(len(units)))):
        chosen.append(int(np.argmin(best)))
        cosine = units @ units[chosen[-1]]
        nearest = np.where(cosine > best, number, nearest)
        best = np.maximum(best, cosine)
    angles = np.arccos(np.clip(best, -1, 1))
    return units[chosen], nearest, np.array([angles[nearest == c].max(initial=0) for c in range(len(chosen))])


def _best(search: Search, floor: np.ndarray, known: np.ndarray, members: np.ndarray, scores: np.ndarray,
          ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The best rows for some anchors: those ``known`` and those that now have ``scores`` with ``members`` of them.

    Best rows are columns of a place (one band of one anchor), a score and an id; of equal scores the smaller ids stay.
    ``floor`` is the least score that can enter a band. It rises here to the last one worth having, so soon hardly any
    score reaches it, and all steps after the first comparison are done for those few alone.
    """
    fits = (search.labels[members][:, None] == labels) == search.same_label
    fits &= scores >= floor[members].min(axis=1)[:, None]
    cell = np.flatnonzero(fits)
    at, row = np.divmod(cell, len(ids))
    other = search.ids[members[at]] != ids[row]
    anchor, row, score = members[at[other]], row[other], scores.ravel()[cell[other]]
    new, band = np.nonzero((score[:, None] >= floor[anchor]) & (score[:, None] <= search.high[anchor]))
    if not len(new):
        return known
    place, score, found = np.hstack([known, [anchor[new] * floor.shape[1] + band, score[new].astype("int64"), ids[row[new]]]])
    order = np.lexsort((found, -score, place))
    place, score, found = place[order], score[order], found[order]
    rank = np.arange(len(place)) - np.searchsorted(place, place)
    last = rank == search.keep - 1
    floor.flat[place[last]] = score[last]
    return np.stack([place, score, found])[:, rank < search.keep]


def walked(search: Search, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows among ``batches`` (id, label, vector) for every anchor and band of ``search``."""
    width = search.vectors.shape[1]
    norms = np.linalg.norm(search.vectors, axis=1)
    centres, cluster, widest = clusters(search.vectors)
    floor = search.low.astype(float)
    best = {}
    for batch in batches:
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        rows = _matrix(batch.column(2), width)
        lengths = np.linalg.norm(rows, axis=1)
        exact = norms.max() * lengths.max(initial=0) < EXACT
        angle = np.arccos(np.clip(rows @ centres.T / np.where(lengths == 0, 1, lengths)[:, None], -1, 1))
        for number in range(len(centres)):
            # Highest cosine between a row and any direction in the cluster; a little wider, for rounding.
            reach = lengths * np.cos(np.maximum(angle[:, number] - widest[number] - 1e-6, 0))
            order = np.argsort(-reach)
            inside = np.nonzero(cluster == number)[0]
            for group in range(0, len(inside), TOGETHER):
                members, known = inside[group:group + TOGETHER], best.get((number, group), NOTHING)
                for at in range(0, len(order), STRIDE):
                    ahead = norms[members] * reach[order[at]]
                    members = members[ahead * (1 + 1e-9) + 1e-6 >= floor[members].min(axis=1)]
                    if not len(members):
                        break
                    part = order[at:at + STRIDE]
                    scores = _scores(search.vectors[members], rows[part], exact)
                    known = _best(search, floor, known, members, scores, ids[part], labels[part])
                best[number, group] = known
    place, score, found = np.hstack([NOTHING, *best.values()])
    anchor, band = np.divmod(place, floor.shape[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(search.ids[anchor], pa.int64()), pa.array(band, pa.int32()),
         pa.array(found, pa.int64()), pa.array(score, pa.int64())], names=["anchor", "band", "id", "score"])


def _searched(rows: DataFrame, search: Search) -> DataFrame:
    """``anchor``, ``band``, ``id``, ``score`` and ``rank`` of the best rows over all tasks."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    found = rows.mapInArrow(lambda batches: walked(shared.value, batches), FOUND)
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.keep)


def hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a band.

    ``rows`` has id, label and vector, an array of whole numbers; ``is_anchor`` is a condition on id. Scores are
    inner products. A negative's score lies between ``low`` and ``high`` percent of the positive's, so it is
    near enough to be hard and far enough not to be a mislabelled positive. Equal scores go to the smaller id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a NULL id, label, vector or component take no part. Vectors shorter than others count as continued
    with zeros. No row is its own partner; rows that repeat another's id count by themselves, but an anchor's id
    is served once, with its smallest label. A search without enough rows returns those there are, and an empty table gives no rows.
    """
    whole = F.transform("vector", lambda x: x.cast("double"))
    valid = checkpointed(rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
                         .select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector")))
    anchors = valid.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    n, width = anchors.count(), valid.agg(F.max(F.size("vector"))).first()[0]
    blocks = -(-n // BLOCK_ANCHORS)
    results = [rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")]
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(part):
            continue
        ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
        vectors = _matrix(part["vector"].combine_chunks(), width)
        everything = np.full((len(ids), 1), np.inf)
        near = _searched(valid, Search(ids, labels, vectors, -everything, everything, True, positives)).toPandas()
        # One band of scores for each positive; places without a positive get a band that nothing fits.
        at = pd.Series(range(len(ids)), ids)[near["anchor"]].to_numpy(), near["rank"].to_numpy() - 1
        lows, highs = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        lows[at] = -(-near["score"] * low // 100)
        highs[at] = near["score"] * high // 100
        found = _searched(valid, Search(ids, labels, vectors, lows, highs, False, negatives))
        chosen = rows.sparkSession.createDataFrame(pa.table({
            "of": near["anchor"], "place": near["rank"] - 1, "positive_id": near["id"], "positive_score": near["score"]}))
        results.append(checkpointed(found.join(chosen, (F.col("anchor") == F.col("of")) & (F.col("band") == F.col("place"))).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
