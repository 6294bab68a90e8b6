"""Single texts of 100,000 words and more, which have to fit in one task."""

import random

from caudal.llm import decontamination, secrets, tokens, toxicity
from tests.llm import brute

DOCS = "doc_id long, text string"


def test_frequent_benchmark_word_in_a_long_text(spark):
    texts = {1: "the other " * 50_000, 2: "nothing here"}
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    items = [(1, "the")]
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute.decontaminate(texts, items)


def test_many_secrets_in_a_long_text(spark):
    rng = random.Random(3)  # made-up hexadecimal strings
    text = " ".join(f"{rng.getrandbits(80):020x}" for _ in range(100_000))
    row = secrets.secret_report(spark.createDataFrame([(1, text)], DOCS)).first()
    assert row["n_hex"] == 100_000
    assert row["base_sha256"] == brute.sha(",".join(f"hex:{21 * i}:{21 * i + 20}" for i in range(100_000)))


def test_long_labelled_toxic_text(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=9))
    texts = [(0, " ".join(word() for _ in range(100_000)), 1)]
    texts += [(i, f"{word()} zorgling {word()}", 1) for i in range(1, 60)]  # "zorgling" is a made-up insult
    texts += [(i, f"{word()} {word()}", 0) for i in range(60, 120)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    grammar = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert grammar.clauses("what a zorgling")["insult"] == 1
    assert grammar.score("you zorgling") > grammar.score("you there")


def test_long_pieces_are_not_cached():
    encoder = tokens.Encoder(tokens.tokenizer_file())
    text = "ab" * 100_000
    first, again = encoder.encode([text, "a word"]), encoder.encode([text, "a word"])
    assert first == again and len(first[0]) > 0
    assert max(map(len, encoder._cache)) <= tokens.MAX_PIECE


def test_rare_words_take_bounded_room(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED", 50)
    encoder = tokens.Encoder(tokens.tokenizer_file())
    rng = random.Random(5)
    signs = ["a", "b", "The", "é", "ß", "ʯ", "×", "٣", "²", "7", "42", "'s", "'", "'ll", "'S", ",", ".", "<", "|", "<|endoftext|>", "_", "~",
             "\\", "[", "`", "é", "中", "😀", "\n", "\t", " ", " ", " ", "  ", " ", "­"]
    texts = ["".join(rng.choices(signs, k=40)) for _ in range(2_000)]
    plain = encoder._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [memoryview(ids).cast("I").tolist() for ids in encoder.encode(texts)] == [p.ids for p in plain]
    assert len(encoder._cache) <= 50
