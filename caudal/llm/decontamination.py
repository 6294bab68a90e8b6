"""Find benchmark passages inside documents.

A benchmark item is matched by its windows: every run of 13 of its words, or all of it
when it is shorter. A window can only occur where its rarest word does. So each window
needs one anchor, its rarest word by the counts of the whole corpus; documents are joined
on anchors only, and around each meeting point the words are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.common import lower_ascii
from caudal.session import materialize

WINDOW = 13
# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Anchors are broadcast up to this many (about 300 bytes each); beyond it they are shuffled.
MAX_BROADCAST_ANCHORS = 100_000


def words(text: Column) -> Column:
    """Lower-case words of a text; a null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _joined(left: DataFrame, right: DataFrame, on, rows: int) -> DataFrame:
    return left.join(F.broadcast(right) if rows <= MAX_BROADCAST_ANCHORS else right, on)


def anchors(items: DataFrame, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where the windows of each item are anchored: ``anchor, item_id, context, at, width``.

    ``context`` holds the words of the item around the anchor, which stands at index
    ``at`` (from 1). The rarest word is the one with the fewest occurrences in ``docs``.
    """
    items = items.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0)
    items = materialize(items.distinct(), "benchmark-items")
    vocabulary = materialize(items.select(F.explode("item").alias("word")).distinct(), "benchmark-words")
    in_docs = docs.select(F.explode_outer(words(F.col("text"))).alias("word"))
    counts = _joined(in_docs, vocabulary, "word", vocabulary.count()).groupBy("word").count()
    placed = (items.select("item_id", "item", F.posexplode("item").alias("pos", "word"))
              .join(counts, "word", "left")
              .groupBy("item_id", "item")
              .agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("count", F.lit(0)).alias("count")))).alias("counts")))
    width = F.least(F.lit(window), F.size("item"))
    starts = F.sequence(F.lit(1), F.size("item") - width + 1)
    rarest = F.array_distinct(F.transform(starts, lambda s: F.array_min(F.transform(
        F.slice("counts", s, width), lambda c: F.struct(c["count"], c["pos"])))["pos"]))
    first = F.greatest(F.col("pos") - width + 2, F.lit(1))
    return (placed.select("item_id", "item", F.explode(rarest).alias("pos"))
            .select(F.element_at("item", F.col("pos") + 1).alias("anchor"), "item_id",
                    F.slice("item", first, F.col("pos") + width - first + 1).alias("context"),
                    (F.col("pos") + 2 - first).alias("at"), width.alias("width")))


def _covered(intervals: Column) -> Column:
    """How many words a set of intervals ``struct(first, last)`` covers."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last"))

    def add(acc, i):
        new = F.greatest(i["last"] - F.greatest(i["first"], acc["last"] + 1) + 1, F.lit(0))
        return F.struct((acc["n"] + new).alias("n"), F.greatest(acc["last"], i["last"]).alias("last"))

    return F.aggregate(F.array_sort(intervals), start, add, lambda acc: acc["n"])


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark words found in each document.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``, one row per
    id. A document word is hit when it lies in an occurrence of a window of any item; a
    document is contaminated when at least one word in twenty is hit. Null and empty texts
    have no words and no hits; items without words are never found; a null item id counts
    as an item named by the empty text. Other columns are not read.
    """
    found = materialize(anchors(items, docs, window), "benchmark-anchors")
    n_anchors = found.count()
    # every document starts with an empty word, which one extra anchor finds, so that
    # documents without hits keep a row
    base = docs.sparkSession.range(1).select(
        F.lit("").alias("anchor"), F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
        F.array().cast("array<string>").alias("context"), F.lit(0).alias("at"), F.lit(0).alias("width"))
    found = found.unionByName(base)
    texts = docs.select("doc_id", F.concat(F.array(F.lit("")), words(F.col("text"))).alias("words"))
    places = texts.select("doc_id", "words", F.posexplode_outer("words").alias("pos", "anchor"))
    # a place carries only the words around it, so that a long text with many places stays small
    left = F.greatest(F.col("pos") - window + 2, F.lit(1))
    places = places.select("doc_id", "anchor", "pos", (left - 1).alias("skipped"),
                           F.size("words").alias("n"), F.slice("words", left, 2 * window).alias("words"))
    met = _joined(places, found, "anchor", n_anchors)
    # in 1-based places of ``words``: where the context would start
    shift = F.col("pos") + 1 - F.col("skipped") - F.col("at")
    starts = F.sequence(F.lit(1), F.size("context") - F.col("width") + 1)
    fits = F.filter(starts, lambda s: (s + shift >= 1) & (
        F.slice("words", F.greatest(s + shift, F.lit(1)), F.col("width")) == F.slice("context", s, F.col("width"))))
    spans = met.select(
        "doc_id", (F.col("n") - 1).cast("long").alias("n_words"), "item_id", "width",
        F.when(F.col("width") > 0, fits).alias("fits"), (shift + F.col("skipped")).alias("shift"))
    # places that don't fit stay as nulls, which the sets leave out: as a filter they would
    # become part of the join and make it carry the words of every place
    fit = F.size("fits") > 0
    interval = F.when(fit, F.struct(
        (F.array_min("fits") + F.col("shift")).alias("first"),
        (F.array_max("fits") + F.col("shift") + F.col("width") - 1).alias("last")))
    item = F.when(fit, F.coalesce(F.col("item_id").cast("string"), F.lit("")))
    hits = spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set(interval).alias("intervals"), F.collect_set(item).alias("items"))
    hits = hits.select("doc_id", "n_words", _covered(F.col("intervals")).alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"))
    return hits.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    bad = materialize(benchmark_hits(docs, items, window).where("contaminated").select("doc_id"), "contaminated")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)
