"""Licence notices against a comparison at every word, on made-up files."""

import random
import re

from caudal.llm import licenses
from caudal.llm.license_notices import NOTICES, PHRASES

SCHEMA = "doc_id long, text string, n_words string, matches string"


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def named(text):
    """Places and labels of key phrases, by looking at every word."""
    ws = split(text)
    found = [(i, label) for label, phrase in PHRASES for i in range(len(ws)) if ws[i:i + len(phrase.split())] == phrase.split()]
    places = sorted(i for i, _ in found)
    return len(ws), len(places), places[0] if places else None, places[-1] if places else None, ",".join(sorted({x for _, x in found}))


def report(spark, texts):
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA)
    return {r["doc_id"]: r for r in licenses.license_report(table).collect()}


def test_key_phrases_match_every_place(spark):
    rng = random.Random(7)
    vocabulary = ["GNU", "general", "Public", "license", "Apache", "MIT", "cc", "by", "é", "it's", "w1", "w2", "w3"]
    texts = {i: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(0, 90))) for i in range(120)}
    texts |= {200: None, 201: "", 202: "MIT", 203: "mit license " * 3000, 204: "ÀCC BY", 205: "gnu general public licenses"}
    found = report(spark, texts)
    assert {i: tuple(r)[1:6] for i, r in found.items()} == {i: named(t) for i, t in texts.items()}
    assert found[203]["n_base"] == 3000 and found[203]["score"] == 1.0
    assert found[201]["labels"] == "" and found[201]["score"] == 0.0


def test_notices_are_found_with_small_changes(spark):
    rng = random.Random(8)
    noise = lambda: " ".join(rng.choices(["the", "software", "of", "and", "license", "w4", "is"], k=rng.randint(0, 60)))
    texts, expected = {}, {}
    for i, (label, phrase, notice) in enumerate(NOTICES):
        ws = split(notice)
        place = next(k for k in range(len(ws)) if ws[k:k + len(phrase.split())] == phrase.split())
        texts[i] = f"{noise()}\n{notice.upper()} {noise()}"
        texts[100 + i] = f"{noise()} {' '.join(w for k, w in enumerate(ws) if k != place)} {noise()}"  # no mandatory phrase
        if len(ws) > 20:
            far = len(ws) - 2 if place < len(ws) // 2 else 1
            texts[200 + i] = f"{noise()} {' '.join(ws[:far] + ['a', 'made', 'up', 'name'] + ws[far:])} {noise()}"
        expected[i] = label
    found = report(spark, texts)
    for i, r in found.items():
        has = expected[i % 100] in r["labels"].split(",")
        assert has == (not 100 <= i < 200), (i, texts[i], r)
        assert 0 <= r["score"] <= 1


def test_no_files(spark):
    assert report(spark, {}) == {}
