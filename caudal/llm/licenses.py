"""Find licence notices in files through a positional index of their rarest words.

The index holds the places of each notice's rarest words, by the number of files that have
them. A file looks up only those words. Each hit says where the notice would start; where
enough rare words agree on one start, the file is compared with the notice there, and its
mandatory phrase must stand in it word for word. A key phrase (``mit license``) is a notice
that must match whole, so its single rarest word finds every place where it stands.

A null text is empty. Repeated rows and ids are each scanned on their own. Other columns are
not read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.license_notices import NOTICES, PHRASES

RARE_WORDS = 8  # indexed words of a notice
SHIFT = 6  # words that may be added to or missing from a quoted notice before the next rare word
MIN_AGREEING = 0.5  # share of a notice's indexed words that must agree on a start
MIN_SHARE = 0.7  # share of a notice's runs of three words that must be there

# Bytes of ASCII letters in lower case, digits and all of UTF-8 beyond ASCII make words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_MATCH = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("width", pa.int32()), ("score", pa.float64())])


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _runs(of: list[bytes]) -> set[tuple]:
    width = min(3, len(of))
    return {tuple(of[i:i + width]) for i in range(len(of) - width + 1)}


def _places(phrase: list[bytes], text: list[bytes]) -> bool:
    return any(text[i:i + len(phrase)] == phrase for i in range(len(text) - len(phrase) + 1))


class LicenseIndex:
    """Notices by the relative positions of their rarest words.

    ``files_with`` counts the files that have a word; a word that no file has is rarest.
    """

    def __init__(self, files_with: dict[bytes, int], phrases=PHRASES, notices=NOTICES):
        split = lambda t: words(t.encode())
        self._notices = [(label, True, split(p), split(p)) for label, p in phrases]
        self._notices += [(label, False, split(p), split(n)) for label, p, n in notices]
        self._runs = [_runs(n[3]) for n in self._notices]
        self._needed, self.postings = [], defaultdict(list)
        for number, (_, phrase, _, notice) in enumerate(self._notices):
            rare = sorted(range(len(notice)), key=lambda i: (files_with.get(notice[i], 0), notice[i], i))
            rare = rare[:1 if phrase else RARE_WORDS]
            self._needed.append(max(1, int(len(rare) * MIN_AGREEING)))
            for place in rare:
                self.postings[notice[place]].append((number, place))

    def find(self, text: list[bytes]) -> list[tuple]:
        """``label, phrase, start, width, score`` of each place with a licence, in order."""
        postings, starts = self.postings, defaultdict(list)
        for at, word in enumerate(text):
            if word in postings:
                for number, place in postings[word]:
                    starts[number].append((at - place, place))
        found = []
        for number, hits in starts.items():
            found += self._whole(number, hits, text) if self._notices[number][1] else self._quoted(number, hits, text)
        return sorted(found, key=lambda m: (m[2], m[3], m[0]))

    def _whole(self, number: int, hits: list[tuple], text: list[bytes]) -> Iterator[tuple]:
        label, _, phrase, _ = self._notices[number]
        for start, _ in hits:
            if start >= 0 and text[start:start + len(phrase)] == phrase:
                yield label, True, start, len(phrase), 1.0

    def _quoted(self, number: int, hits: list[tuple], text: list[bytes]) -> Iterator[tuple]:
        label, _, phrase, notice = self._notices[number]
        hits.sort()
        first, agreeing, free = 0, Counter(), -SHIFT
        for last, (start, place) in enumerate(hits):
            agreeing[place] += 1
            while hits[first][0] < start - SHIFT:
                left = hits[first][1]
                agreeing[left] -= 1
                if not agreeing[left]:
                    del agreeing[left]
                first += 1
            if len(agreeing) < self._needed[number] or start < free:
                continue
            begin = max(0, hits[first][0])
            quoted = text[begin:start + len(notice) + SHIFT]
            score = len(self._runs[number] & _runs(quoted)) / len(self._runs[number])
            if score >= MIN_SHARE and _places(phrase, quoted):
                yield label, False, begin, len(notice), score
                free = start + len(notice)  # the same quotation isn't reported again


def _vocabulary() -> set[bytes]:
    return {w for text in [p for _, p in PHRASES] + [n for _, _, n in NOTICES] for w in words(text.encode())}


def files_with_words(docs: DataFrame, vocabulary: Iterable[bytes]) -> dict[bytes, int]:
    """How many texts have each word of ``vocabulary``; only these counts reach the driver."""
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(wanted.intersection(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "files"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, files long")
    return {bytes(r["word"]): r["files"] for r in counted.groupBy("word").agg(F.sum("files").alias("files")).collect()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, matches``: the licences that each text of ``docs`` names or quotes.

    A match has its ``label``, whether it is a key ``phrase``, its first word (from 0), its
    width in words, and as ``score`` the share of the notice that is there.
    """
    index = LicenseIndex(files_with_words(docs, _vocabulary()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [words(t) for t in batch.column("text").to_pylist()]
            matches = [[dict(zip(_MATCH.names, m)) for m in index.find(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(matches, pa.list_(_MATCH))],
                ["doc_id", "n_words", "matches"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        scan, f"doc_id {id_type}, n_words long, matches array<struct<label: string, phrase: boolean, start: long, width: int, score: double>>")


def license_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: how often key phrases name a licence, where first and
    last, and the labels of all licences named or quoted."""
    named = F.filter("matches", lambda m: m["phrase"])
    listed = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return scan_licenses(docs).withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named.start")).alias("first_word"), F.array_max(F.col("named.start")).alias("last_word"),
        listed(F.col("named")).alias("base_labels"), listed(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches.score")), F.lit(0.0)).alias("score"))
