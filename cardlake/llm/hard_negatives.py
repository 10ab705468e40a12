"""Mine hard negatives: vectors of another label that score almost as high as a positive.

Every vector is cut into segments, and the mean and deviation of each segment are
stored. The product of two means plus or minus the product of two deviations,
times the length of the segment, bounds what the segment adds to an inner product.
Rows whose bound shows that they cannot be among the best are left out, then those
that remain are looked at in finer segments, and only the survivors are scored.

Anchors are taken in blocks of bounded size. A block is sent to all tasks and meets
every row once for the positives and once for the negatives; a task returns only
its best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.context import run_folder
from cardlake.llm.common import stored

SCALE = 256
BEST = 5
LEAST_PERCENT = 80
SEGMENTS = (4, 16)
BLOCK_VALUES = 1 << 20
CELLS = 1 << 21
EXACT, LARGEST = 2.0 ** 53, 2.0 ** 28
NONE, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
Segments = list[tuple[np.ndarray, np.ndarray]]


def _segments(x: np.ndarray) -> Segments:
    """For each number of segments their means and deviations, scaled by the root of the length, so that products of them bound a score."""
    found = []
    for segments in SEGMENTS:
        cuts = np.unique(np.linspace(0, x.shape[1], segments, endpoint=False).astype(int))
        length = np.diff(np.r_[cuts, x.shape[1]])
        mean = np.add.reduceat(x, cuts, axis=1) / length
        spread = np.sqrt(np.add.reduceat((x - np.repeat(mean, length, axis=1)) ** 2, cuts, axis=1))
        found.append((mean * np.sqrt(length), spread))
    return found


def _scores(a: np.ndarray, x: np.ndarray, of_a: Segments, of_x: Segments, possible: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The inner product of every ``possible`` pair that may lie between ``low`` and ``high`` of its row of ``a``; ``NONE`` for the others."""
    size = np.sqrt((a ** 2).sum(axis=1).max(initial=0) * (x ** 2).sum(axis=1).max(initial=0))
    rows, columns = np.arange(len(a)), np.arange(len(x))
    for (a_mean, a_spread), (x_mean, x_spread) in zip(of_a, of_x):
        middle, around = a_mean[rows] @ x_mean[columns].T, a_spread[rows] @ x_spread[columns].T + 1e-9 * size
        possible = possible & (middle + around >= low[rows, None]) & (middle - around <= high[rows, None])
        in_rows, in_columns = possible.any(axis=1), possible.any(axis=0)
        rows, columns, possible = rows[in_rows], columns[in_columns], possible[np.ix_(in_rows, in_columns)]
    a, x = a[rows], x[columns]
    exact = a @ x.T if size < EXACT else a.astype(np.int64) @ x.astype(np.int64).T
    found = np.full((len(of_a[0][0]), len(of_x[0][0])), NONE)
    found[np.ix_(rows, columns)] = np.where(possible, exact.astype(np.int64), NONE)
    return found


class _Best:
    """For each of several places the ``k`` rows that come first by score, then by smaller id."""

    def __init__(self, places: int, k: int):
        self.score, self.id = np.full((places, k), NONE), np.full((places, k), LAST)

    def add(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a matrix of scores, with a line for each of ``places`` and a column for each id; ``NONE`` is no score."""
        k = self.score.shape[1]
        least = self.score[places, -1]
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        line, column = np.nonzero((scores >= least[:, None]) & (scores != NONE))
        place, score, id_ = places[line], scores[line, column], ids[column]
        better = (score > self.score[place, -1]) | (id_ < self.id[place, -1])
        touched = np.unique(place[better])
        place = np.r_[place[better], np.repeat(touched, k)]
        score, id_ = np.r_[score[better], self.score[touched].ravel()], np.r_[id_[better], self.id[touched].ravel()]
        order = np.lexsort((id_, ~score, place))
        place, score, id_ = place[order], score[order], id_[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        kept = rank < k
        self.score[place[kept], rank[kept]], self.id[place[kept], rank[kept]] = score[kept], id_[kept]

    def held(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, id, score) of all rows held."""
        place, rank = np.nonzero(self.score != NONE)
        return place, self.id[place, rank], self.score[place, rank]


def _parts(batches: Iterator[pa.RecordBatch], length: int, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, vectors) of up to ``rows`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0).to_numpy(), part.column(1).to_numpy(), part.column(2).flatten().to_numpy().reshape(-1, length)


def _positives(ids: np.ndarray, labels: np.ndarray, a: np.ndarray, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(anchor_id, id, score) of a task's best rows of the same label for each anchor."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, of_a, places = _Best(len(ids), best), _segments(a), np.arange(len(ids))
        for x_ids, x_labels, x in _parts(batches, a.shape[1], max(64, CELLS // len(ids))):
            possible = (labels[:, None] == x_labels) & (ids[:, None] != x_ids)
            found.add(places, _scores(a, x, of_a, _segments(x), possible, found.score[:, -1], np.full(len(ids), np.inf)), x_ids)
        place, id_, score = found.held()
        yield pa.RecordBatch.from_arrays([pa.array(ids[place]), pa.array(id_), pa.array(score)], names=["anchor_id", "id", "score"])

    return search


def _negatives(ids: np.ndarray, labels: np.ndarray, a: np.ndarray, positive: np.ndarray, positive_score: np.ndarray, best: int,
               least_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(anchor_id, positive_id, positive_score, id, score) of a task's best rows of other labels for each anchor and positive.

    ``positive`` and ``positive_score`` have a line for each anchor; ``NONE`` is no positive.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, of_a, k = _Best(positive.size, best), _segments(a), positive.shape[1]
        wanted = positive_score >= 0
        for x_ids, x_labels, x in _parts(batches, a.shape[1], max(64, CELLS // len(ids))):
            least = np.maximum(positive_score * (least_percent / 100), found.score[:, -1].reshape(-1, k))
            low = np.where(wanted, least, np.inf).min(axis=1)
            scores = _scores(a, x, of_a, _segments(x), labels[:, None] != x_labels, low, positive_score.max(axis=1))
            for p in range(k):
                some = np.flatnonzero(wanted[:, p] & (scores != NONE).any(axis=1))
                mine, top = scores[some], positive_score[some, p, None]
                fits = (mine <= top) & (mine >= 0) & (100 * np.maximum(mine, 0) >= least_percent * top)
                found.add(some * k + p, np.where(fits, mine, NONE), x_ids)
        place, id_, score = found.held()
        anchor, p = place // k, place % k
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[anchor], positive[anchor, p], positive_score[anchor, p], id_, score)],
                                         names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    return search


def _ranked(found: DataFrame, best: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   best: int = BEST, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per anchor, positive and negative: their ids and scores, and the negative's rank from 1.

    ``anchors`` is a condition on ``id_col`` that picks the anchors. Components are
    multiplied by 256 and rounded down, and a score is the inner product of two such
    vectors. An anchor's positives are the ``best`` other rows of its label, and a
    positive's negatives the ``best`` rows of other labels that score no more than it
    does and at least ``least_percent`` of that; ties go to the smaller id. Anchors
    without a positive, and positives without a negative, have no row.

    Rows without an id or a label, and vectors that are null, empty or hold a null or
    non-finite component, take no part, nor do vectors longer than a million, whose
    scores would not fit a long. Vectors with different numbers of components do not
    meet. Of rows that repeat an id, the one with the least label and vector counts.
    """
    v = F.col(vector_col)
    finite = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(v) > 0)
    scaled = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    given = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), scaled.alias("v"), anchors.alias("anchor")).alias("row"))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(given.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.v").alias("length"))
                  .where(square < LARGEST ** 2), "scaled-vectors")

    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard-negatives")
    lengths = rows.where("anchor").groupBy("length").count().collect()
    for length, count in lengths:
        blocks = -(-count * length // BLOCK_VALUES)
        alike = rows.where(F.col("length") == length)
        for block in range(blocks):
            picked = alike.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "label", "v").toArrow()
            if picked.num_rows:
                _mined(alike.select("id", "label", "v"), picked, length, best, least_percent).write.mode("append").parquet(folder)
    return spark.read.schema(FOUND).parquet(folder) if lengths else spark.createDataFrame([], FOUND)


def _mined(rows: DataFrame, picked: pa.Table, length: int, best: int, least_percent: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    ids, labels, a = next(_parts(iter(picked.combine_chunks().to_batches()), length, picked.num_rows))
    near = _ranked(rows.mapInArrow(_positives(ids, labels, a, best), "anchor_id long, id long, score long"), best, "anchor_id").toArrow()
    place = np.argsort(ids)[np.searchsorted(np.sort(ids), near["anchor_id"].to_numpy())]
    positive, score = np.full((2, len(ids), best), NONE)
    positive[place, near["rank"].to_numpy() - 1], score[place, near["rank"].to_numpy() - 1] = near["id"].to_numpy(), near["score"].to_numpy()
    found = rows.mapInArrow(_negatives(ids, labels, a, positive, score, best, least_percent),
                            "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _ranked(found, best, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
