"""Mix documents of several sources to target weights, without sorting documents.

Each source gets a target number of words. What a source must give beyond whole copies
of itself is taken from the documents whose hash lies below the source's threshold. The
threshold is found from histograms: words are summed by source and hash bucket, the
bucket in which the running sum crosses the target is split into finer buckets, and so
on until it holds a single hash value. Only sums per source and bucket are ever ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.common import WORD
from caudal.session import materialize

HASH_BITS = 48
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _hash(doc_id: Column) -> Column:
    """A fixed 48-bit number for each document id, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """The target of each source: ``source, source_size, target``.

    ``sizes`` has ``source, source_size``, one row per source. Sources take ``weights``
    in turn, by code point order with null last, and split ``share`` times all words in
    that proportion. A source stops at ``most`` times its own size; what it cannot take
    goes to the others by weight. Ordered by how soon they fill up, the sources before
    the first that stays below its limit are full, and the rest share what is left.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(turn) - 1) % len(weights) + 1)
    rows = (sizes.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * float(most))
            .withColumn("fills_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onwards))
    rows = rows.withColumn("open", F.col("fills_at") > F.col("level"))
    level = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    target = F.when(F.col("open"), F.least(level * F.col("weight"), F.col("limit"))).otherwise(F.col("limit"))
    return rows.withColumn("target", target).select("source", "source_size", "target")


def thresholds(sized: DataFrame, **targets) -> DataFrame:
    """How to take each source: ``source, source_size, target, copies, cut, with_cut``.

    A document is taken ``copies`` times, and once more if its hash is below ``cut`` (or
    equal to it, where ``with_cut`` holds). ``sized`` has ``source, hash, size``.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    state = (source_targets(sums, **targets)
             .withColumn("copies", copies.cast("int"))
             .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
             .withColumn("cut", F.lit(0).cast("long")))
    kept = ["source", "source_size", "target", "copies"]
    for bits in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
        # the words in each finer bucket of the bucket that the last level chose
        prefix = F.shiftrightunsigned(F.col("hash"), HASH_BITS - bits)
        rows = sized.select(F.col("source").alias("of"), prefix.alias("bucket"), "size")
        parent = F.shiftrightunsigned(F.col("bucket"), LEVEL_BITS)
        level = (rows.groupBy("of", "bucket").agg(F.sum("size").alias("words"))
                 .join(state.select(*kept, "cut", "rest"), F.col("of").eqNullSafe(F.col("source")) & (parent == F.col("cut"))))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        level = level.withColumn("after", running)
        # the first bucket that reaches the rest; the last one if rounding leaves none
        chosen = F.min_by(F.struct("bucket", (F.col("rest") - F.col("after") + F.col("words")).alias("rest"), "words"),
                          F.struct(F.col("after") < F.col("rest"),
                                   F.when(F.col("after") < F.col("rest"), -F.col("bucket")).otherwise(F.col("bucket"))))
        state = (level.groupBy(*kept).agg(chosen.alias("at"))
                 .select(*kept, F.col("at.bucket").alias("cut"), F.col("at.rest").alias("rest"), F.col("at.words").alias("words")))
    # the document on the boundary comes along if that brings the sum nearer to the target
    return state.select(*kept, "cut", (F.col("rest") * 2 > F.col("words")).alias("with_cut"))


def times_taken(hash_: Column) -> Column:
    """How often a document is taken, given the columns of ``thresholds``."""
    extra = (hash_ < F.col("cut")) | ((hash_ == F.col("cut")) & F.col("with_cut"))
    return F.col("copies") + extra.cast("int")


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """What the mix takes of each document.

    Returns ``doc_id, size, source_size, target, taken, source``, one row per row of
    ``docs``. A null text has no words; null is a source of its own; rows that repeat an
    id are taken or left together; an empty table gives an empty result. Other columns
    of ``docs`` are not read.
    """
    sized = materialize(
        docs.select("doc_id", "source", _hash(F.col("doc_id")).alias("hash"), word_count(F.col("text")).alias("size")),
        "mix-sizes")
    plan = materialize(thresholds(sized, **targets).withColumnRenamed("source", "of"), "mix-plan")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * times_taken(F.col("hash"))).alias("taken"), "source"))


def mixed_documents(docs: DataFrame, **targets) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or repeated.

    The thresholds are applied to the documents as they are read, without a shuffle of
    their texts.
    """
    sized = materialize(
        docs.select("source", _hash(F.col("doc_id")).alias("hash"), word_count(F.col("text")).alias("size")),
        "mix-sizes")
    plan = materialize(thresholds(sized, **targets), "mix-plan")
    whole = docs.select(F.struct("*").alias("doc"))
    plan = plan.withColumnRenamed("source", "of")
    taken = whole.join(plan, F.col("doc.source").eqNullSafe(F.col("of")))
    times = times_taken(_hash(F.col("doc.doc_id")))
    return (taken.where(times > 0).select("doc", F.explode(F.array_repeat(F.lit(0), times)).alias("copy"))
            .select("doc.*"))
