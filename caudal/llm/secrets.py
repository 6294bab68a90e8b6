"""Find secrets in texts, linking the parts of a credential that stand apart.

Some patterns are telling by themselves: an assignment to a password-like name, an
access key id, a long hexadecimal run. Others are weak: a 40-character key or a service
address means little alone. Those are reported only when a complementary part of a
credential stands within the same scope of the text, found by an interval join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.session import materialize

# Kinds that count by themselves: pattern, the group whose length is judged, and the
# least length of that group.
STRONG = {
    "assign": (r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Kinds that count only beside a complementary part.
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40),
    "endpoint": (r"(?<![a-z])(?:https?|jdbc:[a-z]+|amqps?|redis|mongodb)://[^\x00-\x20\x22\x27<>]+", 0, 1),
}
# What completes a weak part. A key and an address complete each other, also where the key
# is part of the address.
COMPLEMENTS = {"key": ("access", "endpoint"), "endpoint": ("access", "assign", "key")}
# Text that every complement has in it.
HINT = "AKIA|://|(?i:password|passwd|secret|token|api_?key)"
SCOPE = 300
# Matches are placed in runs of this many, since adding to a list copies it.
RUN = 200


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches as ``struct(start, rank, kind, end)``, in code points from 0.

    The texts between matches and the matches themselves, taken in turn, make up the
    whole text, so the sums of their lengths are the places of the matches.
    """
    rank = [*STRONG, *WEAK].index(kind)
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(acc, piece):
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        found = F.when(F.length(piece["value"]) >= least, F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    no_runs = F.array().cast("array<struct<at:int,found:array<struct<start:int,rank:int,kind:string,end:int>>>>")

    def place(pieces):
        def add_run(runs, first):
            at = F.coalesce(F.get(runs, F.size(runs) - 1)["at"], F.lit(0))
            start = F.struct(at.alias("at"), empty.alias("found"))
            return F.concat(runs, F.array(F.aggregate(F.slice(pieces, first, RUN), start, step)))

        return F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(RUN)), no_runs, add_run,
                           lambda runs: F.flatten(F.transform(runs, lambda run: run["found"])))

    found = F.transform(F.array(pieces), place)[0]  # as a variable, the pieces are cut once
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(empty)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def linked_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts within ``scope`` characters of a part that completes them.

    ``spans`` has ``doc_id, strong, weak`` (arrays of spans). Both sides are cut into
    stretches of ``scope`` characters; a weak part meets the complements of its own
    stretch and its neighbours, so no document is compared part by part.
    """
    weak = (spans.select("doc_id", F.explode("weak").alias("w"))
            .withColumn("stretch", F.floor(F.col("w.start") / scope)))
    pairs = F.array(*[F.struct(F.lit(k).alias("weak_kind"), F.lit(s).alias("by"))
                      for k, kinds in COMPLEMENTS.items() for s in kinds])
    # the first and last complement in each stretch decide for all others in it
    near = (spans.select("doc_id", F.explode(F.concat("strong", "weak")).alias("s"))
            .select("doc_id", "s", F.explode(pairs).alias("pair")).where("pair.by = s.kind")
            .groupBy("doc_id", F.col("pair.weak_kind").alias("for_kind"), F.floor(F.col("s.start") / scope).alias("own"))
            .agg(F.min("s.start").alias("first"), F.max("s.start").alias("last"))
            .withColumn("stretch", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1))))
    close = F.when(F.col("own") > F.col("stretch"), F.col("first") - F.col("w.start") <= scope).when(
        F.col("own") < F.col("stretch"), F.col("w.start") - F.col("last") <= scope).otherwise(F.lit(True))
    return (weak.join(near, ["doc_id", "stretch"]).where((F.col("w.kind") == F.col("for_kind")) & close)
            .groupBy("doc_id").agg(F.collect_set("w").alias("linked")))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Secrets of each document: ``doc_id, strong, linked``, both arrays of spans.

    A span is ``struct(start, rank, kind, end)``, in code points, end exclusive. A null or
    empty text has none. Rows that share an id share the linked parts found under it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id",
        F.array_sort(F.concat(*[_spans(text, k, *v) for k, v in STRONG.items()])).alias("strong"),
        F.when(F.regexp_like(text, F.lit(HINT)),
               F.concat(*[_spans(text, k, *v) for k, v in WEAK.items()])).alias("weak"))
    return found


def secret_report(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document with counts of the strong kinds and all spans as text.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: the SHA-256 is over
    the strong spans, written ``kind:start:end`` and joined by commas in order of start.
    """

    found = materialize(find_secrets(docs, scope), "secret-spans")
    both = found.where(F.size("weak") > 0)
    linked = linked_parts(both, scope)
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    everything = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(found.schema["strong"].dataType))))
    return found.join(linked, "doc_id", "left").select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined(F.col("strong")), 256).alias("base_sha256"), _joined(everything).alias("spans"))
