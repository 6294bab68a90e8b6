"""Quality rules learned as a decision list over plain text statistics.

Sequential covering learns one rule at a time from labelled documents: a conjunction of
thresholds is grown until it is precise, pruned on rows held back from growing, and the
rows that it covers are set aside before the next rule is learned. The rules become one
ordered Spark ``CASE`` expression, so that applying them costs no more than reading them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.common import WORD
from caudal.session import materialize

MAX_LABELLED = 20_000
MIN_PRECISION = 0.97
MIN_COVERED = 5
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of five words that the text has twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    n = F.size(words) - WINDOW + 1

    def runs(h):
        places = F.transform(F.slice(h, 1, n), lambda _, i: F.struct(
            F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]).alias("run"), i.alias("at")))
        return F.array_sort(places)

    def repeated(r):
        same = lambda x, i: x["run"] == F.get(r, i)["run"]
        twice = F.filter(r, lambda x, i: same(x, i + 1) | (F.coalesce(same(x, i - 1), F.lit(False))))
        return F.array_sort(F.transform(twice, lambda x: x["at"]))

    def covered(starts):
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at"))
        return F.aggregate(starts, first, lambda acc, s: F.struct(
            (acc["n"] + F.least(s - acc["at"], F.lit(WINDOW))).alias("n"), s.alias("at")), lambda acc: acc["n"])

    return F.when(n > 1, _with(hashes, lambda h: _with(runs(h), lambda r: covered(repeated(r))))).otherwise(F.lit(0))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    """Plain statistics of every whole text; a null text counts as empty.

    Returns ``doc_id``, the columns named in ``kept``, and ``n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_lines, n_stops``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    full = F.filter(F.split("text", "\n", -1), lambda line: F.regexp_like(line, F.lit(WORD)))
    rows = docs.select("doc_id", *kept, text.alias("text"), words.alias("words"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    return rows.select(
        "doc_id", *kept,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        _with(full, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        count("[A-Z]").alias("n_capitals"),
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        count("[.,;:!?]").alias("n_stops"))


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds; each is (feature, whether at least, value)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def expression(self) -> Column:
        test = F.lit(True)
        for feature, at_least, value in self.conditions:
            test = test & (F.col(feature) >= value if at_least else F.col(feature) < value)
        return test


# What the thresholds are learned on: shares, so that they hold for texts of any length.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols": "n_symbols / n_words",
    "dup_lines": "n_dup_lines / n_lines",
    "repeats": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "stops": "n_stops / n_words",
}


def with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({k: F.coalesce(F.try_divide(*map(F.col, v.split(" / "))), F.lit(0.0)) for k, v in FEATURES.items()})


def _conditions(rows: list, cuts: int = 24) -> dict[tuple[str, bool, float], int]:
    """Candidate thresholds, each with the set of rows that meet it, as bits of a number."""
    found = {}
    for feature in FEATURES:
        values = sorted({r[feature] for r in rows})
        steps = [values[i * (len(values) - 1) // cuts] for i in range(1, cuts + 1)] if values else []
        for value in sorted(set(steps)):
            above = sum(1 << i for i, r in enumerate(rows) if r[feature] >= value)
            found[feature, True, value] = above
            found[feature, False, value] = ((1 << len(rows)) - 1) & ~above
    return found


def learn_rules(rows: list, min_precision: float = MIN_PRECISION, min_covered: int = MIN_COVERED) -> list[Rule]:
    """An ordered list of rules that find poor documents.

    ``rows`` have the features and ``quality`` (0: poor). Two rows in three grow a rule,
    by the information that each threshold gains on poor rows; the others prune it. The
    list ends when no rule covers enough rows with the precision asked for.
    """
    import math

    poor = sum(1 << i for i, r in enumerate(rows) if r["quality"] == 0)
    everything = (1 << len(rows)) - 1
    growing = sum(1 << i for i in range(len(rows)) if i % 3)
    conditions, left, rules = _conditions(rows), everything, []
    precision = lambda s: (s & poor).bit_count() / max(1, s.bit_count())
    while True:
        covered, chosen = left & growing, []
        while (covered & ~poor) and len(chosen) < 4:
            base = math.log2(max(precision(covered), 1e-9))
            gain = lambda c: (covered & conditions[c] & poor).bit_count() * (
                math.log2(max(precision(covered & conditions[c]), 1e-9)) - base)
            best = max(conditions, key=lambda c: (gain(c), c), default=None)
            if best is None or gain(best) <= 0:
                break
            chosen.append(best)
            covered &= conditions[best]
        # drop last conditions while the rows held back do not speak for them

        def worth(n: int) -> float:
            s = left & ~growing
            for c in chosen[:n]:
                s &= conditions[c]
            good = (s & ~poor).bit_count()
            return ((s & poor).bit_count() - good) / max(1, s.bit_count())

        length = max(range(1, len(chosen) + 1), key=lambda n: (worth(n), -n), default=0)
        covered = left
        for c in chosen[:length]:
            covered &= conditions[c]
        if not length or (covered & poor).bit_count() < min_covered or precision(covered) < min_precision:
            return rules
        rules.append(Rule(tuple(chosen[:length])))
        left &= ~covered


def judge(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Statistics and verdict for every document.

    Returns ``doc_id``, the statistics, ``base_failed`` and ``kept``. A document fails at
    once with under 10 words or with over a fifth of its words in repeated runs; otherwise
    it is kept unless a learned rule covers it. Rules are learned from at most
    ``max_labelled`` labelled documents, those with the smallest hash of their id. Null
    labels are ignored; without labels no rule is learned.
    """
    stats = materialize(text_statistics(docs), "text-statistics")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = with_features(stats.withColumn("base_failed", base_failed))
    labelled = (stats.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
                .where(~F.col("base_failed")).select("doc_id", "quality", *FEATURES)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    covered = F.lit(False)
    for rule in reversed(learn_rules(labelled.collect())):
        covered = F.when(rule.expression(), F.lit(True)).otherwise(covered)
    return stats.withColumn("kept", ~F.col("base_failed") & ~covered).drop(*FEATURES)
