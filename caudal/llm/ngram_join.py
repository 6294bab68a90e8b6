"""Group documents whose sets of word n-grams are similar.

Two documents are linked when the Jaccard similarity of their 5-word shingles is at least
0.75, and a group is what links connect. The join is exact and works in four steps:

1. A document can only be linked if three quarters of its shingles occur elsewhere. One
   packed exchange of all shingles finds the few documents for which that holds.
2. With their shingles in one global order, rare ones first, linked documents share one
   of the first quarter. These prefixes connect candidates, without listing any pairs.
3. Connected candidates go into a prefix tree together, which is searched with bounds on
   the overlap that is still possible.
4. Every tree reports each set's group as one link, and the links make up the groups. To
   count the links of each document, every set is looked up; groups alone need fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.components import connected_components
from caudal.llm.shingles import shingle_set
from caudal.llm.similarity_trie import count_links, linked_groups
from caudal.session import materialize

SHARE = (75, 100)
# Sizes of what one task holds at once, in shingles or characters.
BUCKET_SHINGLES = 1_000_000
TREE_SHINGLES = 500_000
BATCH_CHARS = 2_000_000
# Ids of candidate documents are broadcast up to this many (under 30 MB).
MAX_BROADCAST_IDS = 500_000
NOBODY = np.iinfo(np.int64).min
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it spreads ids over the high bits


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and shingle sets of documents, some million characters at a time."""
    for frame in frames:
        ids, sets, chars = [], [], 0
        for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"].tolist()):
            ids.append(doc_id)
            sets.append(shingle_set(text))
            chars += len(text or "")
            if chars > BATCH_CHARS:
                yield np.array(ids, dtype=np.int64), sets
                ids, sets, chars = [], [], 0
        if ids:
            yield np.array(ids, dtype=np.int64), sets


def _print(shingles: np.ndarray) -> str | None:
    return xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, print``: documents with the same set have the same print."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, sets in _batches(frames):
            yield pd.DataFrame({"doc_id": ids, "n_shingles": [len(s) for s in sets], "print": [_print(s) for s in sets]})

    return docs.mapInPandas(sign, "doc_id long, n_shingles long, print string")


def lone_shingles(docs: DataFrame, n_shingles: int) -> DataFrame:
    """``doc_id, lone``: how many shingles of a document no other document has.

    Shingles travel by ranges of their hash, packed to five bytes each. What several
    documents of one batch share travels once and without an owner, so that a shingle of
    very many documents makes no large group. The counts travel packed as well, by
    ranges of a hash of the document.
    """
    bits = max(4, int(np.ceil(np.log2(max(1, n_shingles / BUCKET_SHINGLES)))))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, sets in _batches(frames):
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            hashes, first, times = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
            owner = np.where(times > 1, len(sets), owner[first])
            ids = np.append(ids, NOBODY)
            buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
            short = ((hashes << np.uint64(bits)) >> np.uint64(24)).astype("<u8")
            ends = np.searchsorted(buckets, np.arange((1 << bits) + 1))
            rows = []
            for bucket, (start, end) in enumerate(zip(ends, ends[1:])):
                if end > start:
                    order = np.argsort(owner[start:end], kind="stable")
                    owners, counts = np.unique(owner[start:end], return_counts=True)
                    packed = short[start:end][order].view(np.uint8).reshape(-1, 8)[:, :5]
                    rows.append((bucket, packed.tobytes(), ids[owners].tobytes(), counts.astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "shingles", "owners", "counts"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        packed = np.frombuffer(b"".join(rows["shingles"]), dtype=np.uint8).reshape(-1, 5)
        short = np.zeros((len(packed), 8), dtype=np.uint8)
        short[:, :5] = packed
        owner = np.repeat(np.frombuffer(b"".join(rows["owners"]), dtype=np.int64), np.frombuffer(b"".join(rows["counts"]), dtype="<u4"))
        _, first, times = np.unique(short.view("<u8").ravel(), return_index=True, return_counts=True)
        lone = owner[first[times == 1]]
        ids, counts = np.unique(lone[lone != NOBODY], return_counts=True)
        part = ((ids.astype(np.uint64) * SPREAD) >> np.uint64(64 - bits)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[order], return_index=True)
        return pd.DataFrame({
            "part": parts, "ids": [x.tobytes() for x in np.split(ids[order], starts[1:])][:len(parts)],
            "counts": [x.astype("<u4").tobytes() for x in np.split(counts[order], starts[1:])][:len(parts)]})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        ids, place = np.unique(np.frombuffer(b"".join(rows["ids"]), dtype=np.int64), return_inverse=True)
        counts = np.frombuffer(b"".join(rows["counts"]), dtype="<u4")
        return pd.DataFrame({"doc_id": ids, "lone": np.bincount(place, counts, len(ids)).astype(np.int64)})

    packed = docs.mapInPandas(pack, "bucket int, shingles binary, owners binary, counts binary")
    counted = packed.groupBy("bucket").applyInPandas(count, "part int, ids binary, counts binary")
    return counted.groupBy("part").applyInPandas(total, "doc_id long, lone long")


def shingle_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, print, shingles``: the whole set of each document as an array."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, sets in _batches(frames):
            yield pd.DataFrame({"doc_id": ids, "print": [_print(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    return docs.mapInPandas(rows, "doc_id long, print string, shingles array<long>")


def prefixes(sets: DataFrame) -> DataFrame:
    """``doc_id, shingle``: the first shingles of each set, rare ones first.

    A set of n shingles shares one of its first n - ceil(0.75 n) + 1 with every set it is
    linked to. Those that no other set has are the rarest and are left out.
    """
    rows = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    known = rows.join(shared, "shingle").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("shared"))
    over, of = SHARE
    size = F.size("shingles")
    length = size - F.ceil(size * over / of) + 1 - (size - F.size("shared"))
    first = known.join(sets.select("doc_id", "shingles"), "doc_id").select("doc_id", "shared", length.cast("int").alias("length"))
    return first.where("length > 0").select("doc_id", F.explode(F.slice("shared", F.lit(1), F.col("length"))["shingle"]).alias("shingle"))


def tree_links(sets: DataFrame, candidates: DataFrame, count: bool) -> DataFrame:
    """``a, b, print, n_links``: links ``a, b`` that connect every group of similar sets.

    ``candidates`` has ``node, component, print, copies, n_shingles``. Small components
    share a task but not a tree. A component too large for one tree is cut into blocks, and
    every two blocks meet in a tree of their own. With ``count``, the ``n_links`` of a print
    add up to the copies of all other sets that are similar; otherwise they are 0.
    """
    chosen = candidates.select("component", F.col("node").alias("doc_id"), "print", "copies")
    members = sets.join(chosen, ["doc_id", "print"]).select("component", "doc_id", "print", "copies", "shingles")
    large = (candidates.groupBy("component").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > TREE_SHINGLES)
             .select(F.col("component").alias("of"), F.ceil(F.col("n") * 2 / TREE_SHINGLES).cast("int").alias("blocks")))
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    packs = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2, int(total / TREE_SHINGLES) + 1)
    # (a broadcast of the large components is bounded: each holds half a million shingles or more)
    placed = members.join(F.broadcast(large), F.col("component") == F.col("of"), "left")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    meetings = F.transform(others, lambda other: F.least(other, F.col("block")) * F.col("blocks") + F.greatest(other, F.col("block")))
    trees = (placed.withColumn("block", block)
             .withColumn("tree", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(-1))).otherwise(meetings)))
             .withColumn("pack", F.when(F.col("tree") < 0, F.pmod(F.xxhash64("component"), F.lit(packs)))
                         .otherwise(F.xxhash64("component", "tree")))
             .select("pack", "component", "tree", F.coalesce("block", F.lit(0)).alias("block"),
                     F.coalesce("blocks", F.lit(1)).alias("blocks"), "doc_id", "print", "copies", "shingles"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, place), tree in rows.groupby(["component", "tree"], sort=False):
            tree = tree.drop_duplicates("print")  # an id may have the same text twice
            if len(tree) < 2:
                continue
            ids, links = tree["doc_id"].to_numpy(), 0
            members = [np.asarray(s, dtype=np.int64) for s in tree["shingles"]]
            if count:
                blocks = int(tree["blocks"].iloc[0])
                one, other = divmod(max(place, 0), blocks)
                # pairs within a block count in the tree where it meets the next block
                inner = {b for b, met in ((one, other), (other, one)) if met == (b + 1) % blocks}
                groups, links = count_links(members, tree["copies"].to_numpy(), tree["block"].to_numpy(), inner, SHARE)
            else:
                groups = linked_groups(members, SHARE)
            _, first, member = np.unique(groups, return_index=True, return_inverse=True)
            found.append(pd.DataFrame({"a": ids, "b": ids[first][member], "print": tree["print"].to_numpy(), "n_links": links}))
        links = pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "print": [], "n_links": []})
        return links.astype({"print": object})  # joined text columns are in pieces, which Spark can't take

    return trees.groupBy("pack").applyInPandas(link, "a long, b long, print string, n_links long")


def similar_groups(docs: DataFrame, count: bool = False) -> DataFrame:
    """The group of each document: ``doc_id, n_shingles, component_id``, a row per row of ``docs``.

    ``component_id`` is the smallest id of the group. With ``count`` there is also
    ``n_links``: how many other rows with an id have a text linked to that of the row. Null and empty texts have no
    shingles and are alone. Rows that repeat an id are one document with several texts;
    a null id is in no group and has a null component and no links. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.where("doc_id is not null")
    signed = materialize(signatures(texts), "signatures")

    # of all documents with one set, the smallest id stands for the others
    twins = (signed.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("print", "first", "n"))
    stands = materialize(signed.join(twins, "print", "left").select(
        "doc_id", "n_shingles", "print", F.coalesce("first", "doc_id").alias("first"), F.coalesce("n", F.lit(1)).alias("copies")), "stand-ins")

    # lone shingles are counted by id, which says nothing about one of several texts
    repeated = signed.groupBy("doc_id").count().where("count > 1").select("doc_id")
    lone = lone_shingles(texts, signed.agg(F.sum("n_shingles")).first()[0] or 0).join(repeated, "doc_id", "left_anti")
    over, of = SHARE
    may_link = (F.col("n_shingles") - F.coalesce("lone", F.lit(0))) * of >= F.col("n_shingles") * over
    active = materialize(stands.where("doc_id = first and n_shingles > 0").join(lone, "doc_id", "left")
                         .where(may_link).select("doc_id", "print", "copies", "n_shingles").distinct(), "active")
    few, ids = active.count() <= MAX_BROADCAST_IDS, active.select("doc_id")
    sets = materialize(shingle_rows(texts.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")), "shingle-sets")

    first = materialize(prefixes(sets), "prefixes")
    hubs = first.groupBy("shingle").agg(F.min("doc_id").alias("hub"))
    candidates = connected_components(first.join(hubs, "shingle").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    candidates = materialize(candidates.join(active, F.col("node") == F.col("doc_id")).drop("doc_id"), "candidates")
    found = materialize(tree_links(sets, candidates, count), "tree-links")
    links = found.where("a != b").select("a", "b")

    # an id with several texts links what these texts stand for
    several = stands.groupBy("doc_id").agg(F.min("first").alias("b"), F.max("first").alias("top")).where("b < top").select("doc_id", "b")
    links = links.unionByName(stands.join(several, "doc_id").select(F.col("first").alias("a"), "b"))
    groups = connected_components(links)
    grouped = stands.join(groups, F.col("first") == F.col("node"), "left")
    columns = ["doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")]
    if count:
        counts = found.groupBy("print").agg(F.sum("n_links").alias("others")).where("others > 0")
        grouped = grouped.join(counts, "print", "left")
        twin = F.when(F.col("print").isNull(), 0).otherwise(F.col("copies") - 1)
        columns.append((F.coalesce("others", F.lit(0)) + twin).cast("long").alias("n_links"))
    grouped = grouped.select(*columns)
    nameless = signatures(docs.where("doc_id is null").withColumn("doc_id", F.lit(0).cast("long")))
    return grouped.unionByName(nameless.select(
        F.lit(None).cast("long").alias("doc_id"), "n_shingles", F.lit(None).cast("long").alias("component_id"),
        *[F.lit(0).cast("long").alias("n_links")] * count))
