"""The n-gram join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from caudal.llm import ngram_join
from caudal.operators.components import connected_components
from caudal.llm.similarity_trie import SetTrie, linked_groups
from tests.llm.brute import links, similar

VOCABULARY = [f"w{i}" for i in range(400)]


def near_copies(rng, texts, copies, changes):
    """Made-up texts and copies of them with some words replaced."""
    out = []
    for _ in range(texts):
        words = rng.choices(VOCABULARY, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, copies)):
            copy = list(words)
            for _ in range(rng.randint(0, changes)):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            out.append(" ".join(copy))
    return out


def groups(spark, rows):
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string, component long")).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found}, len(found)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = near_copies(rng, 40, 6, 3) + [None, "", " \t\n", "One two", "one TWO", "É two", "é two", "same same same same same same same"]
    rng.shuffle(texts)
    docs = dict(enumerate(texts, start=-5))
    found, n = groups(spark, [(i, t, 7) for i, t in docs.items()])
    assert n == len(docs) and found == similar(docs)


def test_components_over_several_trees(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TREE_SHINGLES", 300)
    rng = random.Random(4)
    docs = dict(enumerate(near_copies(rng, 4, 30, 2)))
    assert groups(spark, [(i, t, 0) for i, t in docs.items()])[0] == similar(docs)


@pytest.mark.parametrize("shingles", [500_000, 900])
def test_number_of_links_matches_all_pairs(spark, monkeypatch, shingles):
    monkeypatch.setattr(ngram_join, "TREE_SHINGLES", shingles)
    rng = random.Random(8)
    texts = near_copies(rng, 6, 40, 4) + [None, "", "One two", "one TWO"]
    texts += texts[:9]
    # an id with a second, much longer text of its own
    rows = [*enumerate(texts), (0, " ".join(f"own{i}" for i in range(500)))]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), count=True).collect()
    expected = links([text for _, text in rows])
    assert max(expected) > 5
    assert sorted((r["doc_id"], r["n_links"]) for r in found) == sorted((i, n) for (i, _), n in zip(rows, expected))


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d e f", 0), (2, "a b c d e f", 0), (2, "q r s t u v", 0), (3, "q r s t u v", 0), (None, "a b c d e f", 0), (1, "a b c d e f", 0)]
    found, n = groups(spark, rows)
    assert n == 6
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1), None: (2, None)}


def test_empty_table(spark):
    assert groups(spark, []) == ({}, 0)


@pytest.mark.parametrize("seed", range(5))
def test_trie_finds_all_similar_sets(seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 90, (3, 25))
    sets = [np.unique(np.append(base[rng.integers(3)][rng.random(25) > 0.1], rng.integers(0, 90, 2))) for _ in range(40)]
    trie = SetTrie(sets)
    for i, one in enumerate(sets):
        both = [len(np.intersect1d(one, other)) for other in sets]
        assert trie.similar(i).tolist() == [j for j, n in enumerate(both) if 100 * n >= 75 * (len(one) + len(sets[j]) - n)]
    assert len(linked_groups(sets)) == len(sets)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}
