"""Score documents for toxicity with a weighted grammar of clauses.

Single words mislead: an insult may be denied, or quoted from somebody else. So words
first become classes (insult, threat, target, denial, report), and small transducers, one
after the other, rewrite the classes of each clause: a denial weakens what follows, a
report marks the clause, and a target turns an insult into an attack. What counts is the
kind of clause that comes out. Insulting words beyond the listed ones and the weight of
every kind of clause are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.session import materialize

MAX_LABELLED = 20_000
STEM_LENGTHS = range(4, 11)
# How surely a stem must belong to toxic texts: the log of the odds against chance.
MIN_EVIDENCE = 17.0

# Whole words of each class, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot idiots moron morons stupid dumb fool loser losers scum trash garbage pathetic worthless disgusting clown jerk "
              "dummkopf trottel abschaum widerlich imbécile crétin ordure minable imbécil estúpido basura asqueroso",
    "threat": "kill hurt destroy strangle stab töten umbringen tuer frapper matar golpear",
    "target": "you your yourself he she they him her them du dich ihr euch sie tu toi vous tú usted ustedes ellos",
    "denial": "not no never isn't aren't nicht kein nie pas jamais nunca",
    "report": "said says wrote writes claimed called quoted sagte schrieb dit écrit dijo escribió",
}
CLASS = {word: kind for kind, words in WORDS.items() for word in words.split()}
CLAUSE_END = re.compile(r"[.;:!?\n]+")
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
DENIAL_REACH = 3

# What a clause may come out as, with the weight it has before any label is seen.
KINDS = {"insult": 2.0, "attack": 3.0, "menace": 3.0, "denied": 0.5, "reported": 1.0}


def _deny(symbols: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """A denial turns an insult or threat shortly after it into a denied one."""
    out, denial = [], -1 - DENIAL_REACH
    for at, kind in symbols:
        if kind == "denial":
            denial = at
        else:
            out.append((at, "denied" if kind in ("insult", "threat") and at - denial <= DENIAL_REACH else kind))
    return out


def _report(symbols: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """After a verb of saying, insults and threats are somebody else's."""
    out, reported = [], False
    for at, kind in symbols:
        if kind == "report":
            reported = True
        else:
            out.append((at, "reported" if reported and kind in ("insult", "threat") else kind))
    return out


def _aim(symbols: list[tuple[int, str]]) -> list[str]:
    """With a target in the clause, an insult is an attack and a threat a menace.

    A threat without a target means nothing and goes.
    """
    aimed = any(kind == "target" for _, kind in symbols)
    turned = {"insult": "attack", "threat": "menace"} if aimed else {"threat": None}
    return [k for k in (turned.get(kind, kind) for _, kind in symbols) if k in KINDS]


@dataclass
class ToxicityGrammar:
    """Learned stems and words of insult, and the weight of every kind of clause."""

    stems: list[str] = field(default_factory=list)
    words: list[str] = field(default_factory=list)
    weights: dict[str, float] = field(default_factory=lambda: dict(KINDS))
    bias: float = -3.0

    def __post_init__(self):
        words = sorted({*self.words, *(w for k in ("insult", "threat") for w in WORDS[k].split())})
        parts = [f"{re.escape(w)}(?![^\\W_])" for w in words] + [re.escape(s) for s in sorted(self.stems)]
        self._any = re.compile(rf"(?<![^\W_])(?:{'|'.join(parts)})")
        self._stems, self._classes = frozenset(self.stems), dict.fromkeys(self.words, "insult") | CLASS
        self._lengths = sorted({len(s) for s in self.stems})

    def _class(self, word: str) -> str | None:
        return self._classes.get(word) or ("insult" if any(word[:n] in self._stems for n in self._lengths) else None)

    def clauses(self, text: str | None) -> dict[str, int]:
        """How many words of each kind the whole text has; a null text has none."""
        text, counts, done = (text or "").lower(), dict.fromkeys(KINDS, 0), 0
        for found in self._any.finditer(text):
            if found.start() < done:
                continue  # its clause is counted already
            start = max((text.rfind(c, done, found.start()) for c in ".;:!?\n"), default=-1) + 1 or done
            end = CLAUSE_END.search(text, found.end())
            done = end.start() if end else len(text)
            symbols = [(at, kind) for at, word in enumerate(WORD.findall(text, start, done)) if (kind := self._class(word))]
            for kind in _aim(_report(_deny(symbols))):
                counts[kind] += 1
        return counts

    def score(self, text: str | None) -> float:
        return self.score_counts(self.clauses(text))

    def score_counts(self, counts: dict[str, int]) -> float:
        total = self.bias + sum(self.weights[k] * math.log2(1 + n) for k, n in counts.items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def fit_weights(grammar: ToxicityGrammar, counts: list[dict[str, int]], labels: list[int], pull: float = 0.002) -> ToxicityGrammar:
    """Logistic regression on the clauses of labelled texts, held near the first weights."""
    if len(set(labels)) < 2:
        return grammar
    kinds = list(KINDS)
    x = np.log2(1 + np.array([[c[k] for k in kinds] for c in counts], dtype=float))
    x, y = np.column_stack([x, np.ones(len(x))]), np.array(labels, dtype=float)
    start = np.array([*KINDS.values(), -3.0])
    w, share = start.copy(), y.mean()
    importance = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(y)
    for _ in range(25):  # Newton's steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ ((p - y) * importance) + pull * (w - start)
        bend = (x * (p * (1 - p) * importance)[:, None]).T @ x + pull * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    # a clause never speaks for a text
    return ToxicityGrammar(grammar.stems, grammar.words, {k: max(0.0, float(v)) for k, v in zip(kinds, w)}, float(w[-1]))


def learn_insults(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Stems and whole words that toxic texts have and others don't.

    ``texts`` has ``text, label``. Copies of a text with one label count as one text. A stem
    counts when toxic texts have it too often for chance. A text counts once for it, and so
    does a word before it, which keeps near copies from passing as evidence. If hardly any
    other text has words with the stem, it stands for all of them. If some do, only those of
    its words count that toxic texts alone have, twice or more.
    """
    texts = materialize(texts.dropDuplicates(["text", "label"]), "toxic-distinct")
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}']+")
    # each word with a hash of the one before it
    with_before = F.transform("words", lambda word, at: F.struct(
        word.alias("word"), F.xxhash64(F.get("words", at - 1)).alias("before")))
    pairs = (texts.select("label", F.xxhash64("text").alias("doc"), words.alias("words"))
             .select("label", "doc", F.inline(with_before))
             .where(F.length("word") >= min(STEM_LENGTHS)))
    lengths = F.filter(F.array(*map(F.lit, STEM_LENGTHS)), lambda n: n <= F.length("word"))
    stems = F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem")
    rate = texts.agg(F.avg("label")).first()[0] or 1.0
    needed = math.ceil(MIN_EVIDENCE / -math.log(max(min(rate, 0.5), 1e-3)))
    counts = pairs.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    candidates = (counts.select("toxic", "all", stems)
                  .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
                  .where((F.col("toxic") >= needed) & (F.col("toxic") >= 0.6 * F.col("all"))))
    # both sides have one row per stem, so a frequent stem makes no large group in the join
    evidence = (pairs.where("label = 1").select("doc", "before", stems)
                .groupBy("stem").agg(F.countDistinct("doc").alias("docs"), F.countDistinct("before").alias("contexts"))
                .where(F.least("docs", "contexts") >= needed))
    proven = (evidence.join(candidates, "stem")
              .select("stem", "docs", (F.col("toxic") >= 0.99 * F.col("all")).alias("pure")).collect())
    docs = {r["stem"]: r["docs"] for r in proven if r["pure"]}
    shorter = lambda stem: (stem[:n] for n in range(min(STEM_LENGTHS), len(stem)))
    # the longest form that nearly all texts with a stem have says most: "pathetic", not "path"
    full = docs.keys() - {s for t in docs for s in shorter(t) if s in docs and docs[t] >= 0.95 * docs[s]}
    pure = [s for s in full if not any(t in full for t in shorter(s))]
    mixed = [r["stem"] for r in proven if not r["pure"]]
    if not mixed:
        return sorted(pure), []
    known = texts.sparkSession.createDataFrame([(s,) for s in mixed], "stem string")
    alone = (counts.where("toxic = all and toxic >= 2").select("word", stems).join(F.broadcast(known), "stem")
             .select("word").distinct().collect())
    return sorted(pure), sorted(r["word"] for r in alone)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityGrammar:
    """Learn insults and weights from at most ``max_labelled`` labelled documents.

    They are those with the smallest hash of their id. Null labels are ignored; without
    labels of both kinds, the listed words and first weights stand.
    """
    some = (labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("label")).distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled))
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "label"), "toxic-labelled")
    grammar = ToxicityGrammar(*learn_insults(texts))

    @F.pandas_udf("array<int>")
    def count(batch: pd.Series) -> pd.Series:
        return pd.Series([list(grammar.clauses(t).values()) for t in batch])

    rows = (texts.select("label", count("text").alias("counts")).groupBy("label", "counts").count()
            .orderBy("label", "counts").collect())
    times = [r["count"] for r in rows]
    return fit_weights(grammar, [dict(zip(KINDS, r["counts"])) for r, n in zip(rows, times) for _ in range(n)],
                       [r["label"] for r, n in zip(rows, times) for _ in range(n)])


def toxicity_score(grammar: ToxicityGrammar, text: Column) -> Column:
    """The score of each whole text, from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return score(text)
