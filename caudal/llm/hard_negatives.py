"""Mine hard negatives: vectors of another label that score just below an anchor's positives.

Each anchor's best vectors of its own label are its positives. Its negatives for a positive
are the best ones of other labels that score no more than the positive and at least a given
share of that. Both are threshold searches: every block of vectors gets an index that omits
what norm bounds cover, and is searched with a high threshold that is lowered until an
anchor's windows are full. Full windows raise the threshold for all blocks that follow.

Anchors are the queries and all vectors are searched. Anchors are shipped to the tasks in
groups of bounded size, so the vectors are never shuffled.

Vectors are scaled and rounded down to whole numbers, so scores are exact (up to 2**53) and
ties are broken by the smaller id. A shorter vector counts as ending in zeros. Rows without
a label or vector, or with a null or infinite number or NaN in it, take no part. A row that
is there twice takes two places; an anchor id that is there twice is one anchor, with its
least label and vector. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.norm_index import NormIndex
from caudal.session import materialize

SCALE = 256
# Sizes of what one task holds at once.
BLOCK_ROWS, QUERY_ROWS = 4_096, 512
ANCHOR_VALUES = 4_000_000  # numbers in the vectors of one group of anchors
# Thresholds of a window that isn't full yet, from its least (0) to its greatest score (1).
LEVELS = (0.8, 0.7, 0.6, 0.3, 0.0)
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the rows that take part."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding")).where(
        "label is not null and embedding is not null and vec_id is not null").where(~F.exists("embedding", bad))


def _matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Whole-number vectors of one width. What goes beyond it meets only zeros of the anchors."""
    sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    if (sizes == width).all():
        return np.floor(values.reshape(-1, width) * scale)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[place < width], place[place < width]] = np.floor(values[place < width] * scale)
    return out


class Windows:
    """The best rows found so far for each window of each anchor.

    Window ``j`` of anchor ``i`` takes ``size`` rows with a score from ``low[i, j]`` to
    ``high[i, j]``, the best first and of equal ones those with the smaller id.
    """

    def __init__(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, size: int):
        self._vectors, self._norms = vectors, np.sqrt(np.square(vectors).sum(axis=1))
        self._low, self._high, self._size = low, high, size
        self.scores = np.full((*low.shape, size), -np.inf)
        self.ids = np.full((*low.shape, size), np.iinfo(np.int64).max)

    def search(self, anchors: np.ndarray, index: NormIndex, ids: np.ndarray, barred) -> None:
        """Take what a block adds. ``barred(anchors, rows)`` tells pairs that don't count."""
        for start in range(0, len(anchors), QUERY_ROWS):
            some = anchors[start:start + QUERY_ROWS]
            before, reach = (self.scores[some], self.ids[some]), (self._norms[some] * index.longest + 1)[:, None]
            low, high = np.maximum(self._low[some], -reach), np.minimum(self._high[some], reach)
            worst, empty = before[0][:, :, -1], self._high[some] < self._low[some]
            open_ = np.flatnonzero(~(empty | (high < low)).all(axis=1))
            for level in LEVELS:
                if not len(open_):
                    break
                wanted = np.where(worst > -np.inf, np.maximum(worst, low), low + level * (high - low))
                least = np.where(empty, np.inf, wanted).min(axis=1)[open_]
                query, row, scores = index.at_least(self._vectors[some[open_]], least)
                counts = ~barred(some[open_[query]], row)
                self._merge(some, before, open_[query[counts]], ids[row[counts]], scores[counts])
                settled = (self.scores[some[open_], :, -1] >= least[:, None]) | (least[:, None] <= low[open_]) | empty[open_]
                open_ = open_[~settled.all(axis=1)]

    def _merge(self, some: np.ndarray, before: tuple, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """The best of what was there before a block and of what the block has, for anchors that were asked for."""
        asked = np.unique(query)
        for j in range(self._low.shape[1]):
            fits = (scores >= self._low[some[query], j]) & (scores <= self._high[some[query], j])
            anchor = np.concatenate([query[fits], np.repeat(asked, self._size)])
            one = np.concatenate([ids[fits], before[1][asked, j].ravel()])
            score = np.concatenate([scores[fits], before[0][asked, j].ravel()])
            order = np.lexsort((one, -score, anchor))
            anchor, one, score = anchor[order], one[order], score[order]
            place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
            best = place < self._size
            self.scores[some[anchor[best]], j, place[best]] = score[best]
            self.ids[some[anchor[best]], j, place[best]] = one[best]


def _best(rows: DataFrame, anchors: dict, low: np.ndarray, high: np.ndarray, size: int, same: bool) -> DataFrame:
    """``anchor, window, rank, vec_id, score``: the best rows for each window of each anchor.

    ``same`` asks for other rows of the anchor's label, otherwise for rows of other labels.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        own_id, own_label, vectors = anchors["ids"], anchors["labels"], anchors["vectors"]
        windows = Windows(vectors, low, high, size)
        for batch in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, b.num_rows, BLOCK_ROWS)):
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            block = _matrix(batch.column("embedding"), vectors.shape[1], anchors["scale"])
            if same:
                for label in np.intersect1d(labels, own_label):
                    rows = np.flatnonzero(labels == label)
                    windows.search(np.flatnonzero(own_label == label), NormIndex(block[rows]), ids[rows],
                                   lambda anchor, row: own_id[anchor] == ids[rows[row]])
            else:
                windows.search(np.arange(len(own_id)), NormIndex(block), ids, lambda anchor, row: own_label[anchor] == labels[row])
        anchor, window, place = np.nonzero(windows.scores > -np.inf)
        found = (anchor, window, windows.ids[anchor, window, place], windows.scores[anchor, window, place])
        yield pa.RecordBatch.from_arrays([pa.array(f.astype(np.int64)) for f in found], ["anchor", "window", "vec_id", "score"])

    found = rows.mapInArrow(search, "anchor long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_share: tuple[int, int] = (80, 100), scale: int = SCALE) -> DataFrame:
    """For each anchor and positive, its hard negatives from the best one on.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` chooses the anchors by these.
    A negative scores at least ``least_share`` of the positive. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``; a positive without
    such negatives has no rows.
    """
    spark, rows = vectors.sparkSession, usable(vectors)
    chosen = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*")
    count, width = chosen.agg(F.count("*"), F.max(F.size("embedding"))).first()
    groups = -(-count * (width or 0) // ANCHOR_VALUES)
    parts = []
    for group in range(groups):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        column = lambda name: own.column(name).chunk(0)
        anchors = {"ids": column("vec_id").to_numpy(), "labels": column("label").to_numpy(), "scale": scale,
                   "vectors": _matrix(column("embedding"), width, scale)}
        any_score = np.full((own.num_rows, 1), np.inf)
        near = _best(rows, anchors, -any_score, any_score, positives, same=True).toArrow().to_pydict()
        high, ids = np.full((own.num_rows, positives), -np.inf), np.zeros((own.num_rows, positives), dtype=np.int64)
        at = np.array(near["anchor"], dtype=np.int64), np.array(near["rank"], dtype=np.int64) - 1
        high[at], ids[at] = near["score"], near["vec_id"]
        over, of = least_share
        # (an empty window where there is no positive, or where its score is negative)
        low = np.where(np.isfinite(high), np.ceil(over * high / of), np.inf)
        found = _best(rows, anchors, low, high, negatives, same=False)
        windows = spark.createDataFrame(pa.table({
            "anchor": np.repeat(np.arange(own.num_rows), positives), "window": np.tile(np.arange(positives), own.num_rows),
            "anchor_id": np.repeat(anchors["ids"], positives), "positive_id": ids.ravel(),
            "positive_score": np.where(np.isfinite(high), high, 0).astype(np.int64).ravel()}))
        parts.append(materialize(found.join(F.broadcast(windows), ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    result = spark.createDataFrame([], RESULT)
    for part in parts:
        result = result.unionByName(part)
    return result
