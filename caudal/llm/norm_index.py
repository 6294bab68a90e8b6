"""Threshold search over a block of vectors, with an index cut short by norm bounds."""

from __future__ import annotations

import numpy as np

PARTS = 4  # dimensions are added up in this many parts
SLACK = 1 + 1e-9  # norms are rounded, scores are not


def part_norms(vectors: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Norms of what is left of each vector from every part of its dimensions on."""
    squares = np.square(vectors[:, order])
    cuts = _cuts(vectors.shape[1])
    return np.stack([np.sqrt(squares[:, cut:].sum(axis=1)) for cut in cuts], axis=1)


def _cuts(dimensions: int) -> list[int]:
    return [dimensions * i // PARTS for i in range(PARTS + 1)]


class NormIndex:
    """Vectors of one block, searched for all that score at least a threshold with a query.

    Dimensions go from heavy to light. The index omits the last ones of a vector as long as
    their norm, times that of any query, stays below the thresholds: they can't lift a
    vector over it by themselves. The search adds up the indexed dimensions, drops vectors
    whose remaining norm can't make up for what is missing, and completes the others.
    """

    def __init__(self, vectors: np.ndarray):
        self._order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self._vectors, self._left = vectors[:, self._order], part_norms(vectors, self._order)
        self.longest = float(self._left[:, 0].max(initial=0))

    def at_least(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs ``query, vector, score`` with at least the query's threshold."""
        left, queries = part_norms(queries, self._order), queries[:, self._order]
        norms = np.maximum(left[:, 0], 1e-300)
        least = float((thresholds / norms).min(initial=np.inf))
        # the part from which a vector is left out of the index
        end = np.minimum((self._left >= least).sum(axis=1), PARTS) if least > 0 else np.full(len(self._vectors), PARTS)
        rows = np.argsort(-end, kind="stable")
        vectors, end, cuts = self._vectors[rows], end[rows], _cuts(queries.shape[1])
        scores = np.zeros((len(queries), len(rows)))
        for part in range(PARTS):
            indexed = int(np.searchsorted(-end, -part, side="left"))  # vectors that have this part
            if part == PARTS // 2 and indexed:
                hope = scores[:, :indexed] + left[:, part, None] * self._left[rows[:indexed], part] * SLACK
                alive = (hope >= thresholds[:, None]).any(axis=0)
                if not alive.all():
                    keep = np.concatenate([np.flatnonzero(alive), np.arange(indexed, len(rows))])
                    rows, vectors, end, scores = rows[keep], vectors[keep], end[keep], scores[:, keep]
                    indexed = int(alive.sum())
            dims = slice(cuts[part], cuts[part + 1])
            scores[:, :indexed] += queries[:, dims] @ vectors[:indexed, dims].T
        missing = left[:, end] * self._left[rows, end] * SLACK
        query, row = np.nonzero(scores + missing >= thresholds[:, None])
        exact = scores[query, row]
        for stop in np.unique(end[row]):
            at = np.flatnonzero(end[row] == stop)
            exact[at] += np.einsum("ij,ij->i", queries[query[at], cuts[stop]:], vectors[row[at], cuts[stop]:])
        found = exact >= thresholds[query]
        return query[found], rows[row[found]], exact[found]
