"""Hard negatives against a comparison with every row, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caudal.llm import hard_negatives
from caudal.llm.norm_index import NormIndex

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank string"


def mine(rows, anchor, positives=5, negatives=5):
    whole = lambda v: [math.floor(256 * x) for x in v]
    rows = [(i, label, whole(v)) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for one, own, query in sorted(r for r in rows if anchor(r[0])):
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, label) for i, label, v in rows if i != one)
        for good, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fit = [s for s in scored if s[2] != own and 80 * -good <= 100 * -s[0] <= 100 * -good][:negatives]
            out += [(one, positive, rank, i, -good, -score) for rank, (score, i, _) in enumerate(fit, 1)]
    return out


def vectors(rng, n, width=12):
    """Vectors near a few centres, with ties, copies and rows that take no part."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        v = [round(x + rng.gauss(0, 0.5), 1) for x in rng.choice(centres)]
        rows.append((i, rng.randrange(3), rng.choice(rows)[2] if i > 9 and rng.random() < 0.2 else v))
    rows += [(n, None, [1.0] * width), (n + 1, 1, None), (n + 2, 1, [None] * width), (n + 3, 1, [math.inf] * width),
             (n + 4, 1, [math.nan] * width), (n + 5, 2, [0.0] * width), (n + 6, 2, [0.5] * 3), (n + 7, 0, [])]
    return rows


@pytest.mark.parametrize("values", [4_000_000, 60])
def test_matches_comparison_with_all_rows(spark, monkeypatch, values):
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", values)  # one group of anchors, or several
    rows = vectors(random.Random(5), 300)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = mine(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_without_rows_or_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], "", ""), (1, 1, [1.0], "", "")], SCHEMA)
    assert hard_negatives.hard_negatives(one, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(one, F.lit(True)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_index_finds_all_pairs_over_a_threshold(seed):
    rng = np.random.default_rng(seed)
    block = np.floor(rng.normal(0, 60, (200, 17)) * rng.random((200, 1)))
    queries = np.floor(rng.normal(0, 60, (9, 17)))
    scores = queries @ block.T
    for share in (0.999, 0.95, 0.5, 0.0):
        thresholds = np.quantile(scores, share, axis=1)
        query, row, score = NormIndex(block).at_least(queries, thresholds)
        expected = np.argwhere(scores >= thresholds[:, None])
        assert sorted(zip(query, row)) == [tuple(e) for e in expected]
        assert (scores[query, row] == score).all()
