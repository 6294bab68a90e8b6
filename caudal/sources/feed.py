"""Landed attempts of the paged JSON feed: pick the used response per page, decode the
pages into records numbered in arrival order, and check runs before they land.

``feed_pages`` holds one row per fetch attempt (``run_id``, ``page_offset``,
``attempt``, ``requested_at``, ``http_status``, ``body``). Only narrow columns cross
the network while the used attempt, the end of the feed and the page ordinals are
worked out; bodies are joined back once, by ``fetch_id``, and decoded where they sit.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.json_text import values_as_text
from caudal.session import checkpoint_root, share_package

ATTEMPT_ORDER = ("attempt", "requested_at", "fetch_id")
# Offsets whose record counts are added up in one task.
BLOCK_OFFSETS = 1_000_000


class FeedRunFailed(Exception):
    """A run cannot be landed: a page failed every attempt, or the run has no records or
    lacks required columns."""


def element_count(body) -> Column:
    """Elements of a body that is one whole JSON array; null for any other text or null.

    Spark's JSON functions don't look behind the first value. So the body becomes the
    first element of an array whose second one is a mark made from the body: only behind
    a body that is a single value is the mark in its place.
    """
    b = F.col(body) if isinstance(body, str) else body
    mark = F.hex(F.xxhash64(b))
    marked = F.concat(F.lit("["), b, F.lit(',"'), mark, F.lit('"]'))
    return F.when(F.get_json_object(marked, "$[1]") == mark, F.json_array_length(b))


def is_accepted(status="http_status", body="body") -> Column:
    """An accepted response: status 200 and a body that is a whole JSON array."""
    return (F.col(status) == 200) & element_count(F.col(body)).isNotNull()


def attempt_flags(feed: DataFrame) -> DataFrame:
    """Narrow per-attempt view: acceptance and element count, computed at the scan."""
    return feed.select(
        "fetch_id", "run_id", "page_offset", "page_limit", "attempt", "requested_at", "http_status",
        F.coalesce(is_accepted(), F.lit(False)).alias("accepted"),
        F.when(F.col("http_status") == 200, element_count("body")).alias("records"),
    )


def page_choices(feed: DataFrame) -> DataFrame:
    """One row per (run_id, page_offset): attempts and the used accepted attempt.

    The used attempt is the accepted one with the smallest attempt number, ties by
    ``requested_at`` then ``fetch_id``. No body crosses this shuffle.
    """
    flags = attempt_flags(feed)
    used = F.min(F.when(F.col("accepted"), F.struct(*ATTEMPT_ORDER, "records")))
    return flags.groupBy("run_id", "page_offset").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max("page_limit").alias("page_limit"),
        used.alias("_used"),
    ).select(
        "run_id", "page_offset", "attempts", "page_limit",
        F.col("_used.fetch_id").alias("used_fetch_id"),
        F.col("_used.records").cast("long").alias("records"),
    )


def counted_pages(feed: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Pages the scan counts per run, with each run's outcome on every row.

    Pages count in ascending offset up to, not including, the first page whose used
    body is an empty array (all pages when there is none). ``failed_offset`` is the
    smallest counted page without an accepted attempt (null when the scan succeeds);
    ``page_start`` is the number of records in earlier counted pages, so that
    ``page_start + pos`` numbers records 0 to n-1 without gaps after short pages.

    The page choices (narrow, one row per page) are checkpointed, since they are used
    several times; ``pages`` gives them where they are at hand. Ends come from an aggregation and starts from sums over blocks of
    offsets, so no task holds all pages of a run.
    """
    checkpoint_root(feed.sparkSession)
    pages = page_choices(feed).checkpoint() if pages is None else pages
    ends = run_ends(pages)
    block = F.floor(F.col("page_offset") / BLOCK_OFFSETS).alias("_block")
    counted = pages.join(F.broadcast(ends), "run_id").filter(
        F.col("end_offset").isNull() | (F.col("page_offset") < F.col("end_offset"))).select("*", block)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.groupBy("run_id", "_block").agg(F.sum("records").alias("_sum"))
    blocks = sums.select("run_id", "_block", F.sum("_sum").over(
        earlier(Window.partitionBy("run_id").orderBy("_block"))).alias("_before"))
    inside = F.sum("records").over(earlier(Window.partitionBy("run_id", "_block").orderBy("page_offset")))
    return counted.withColumn("_inside", inside).join(blocks, ["run_id", "_block"]).select(
        "run_id", "page_offset", "attempts", "page_limit", "used_fetch_id", "records",
        F.col("end_offset").isNotNull().alias("end_marker"), "failed_offset",
        (F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0))).cast("long").alias("page_start"),
    )


def run_ends(pages: DataFrame) -> DataFrame:
    """Per run of ``page_choices``: the first empty page, and the first page before it that
    no attempt fetched (each null when there is none)."""
    first = pages.groupBy("run_id").agg(
        F.min(F.when(F.col("records") == 0, F.col("page_offset"))).alias("end_offset"),
        F.min(F.when(F.col("used_fetch_id").isNull(), F.col("page_offset"))).alias("_failed"),
    )
    before_end = F.col("end_offset").isNull() | (F.col("_failed") < F.col("end_offset"))
    return first.select("run_id", "end_offset", F.when(before_end, F.col("_failed")).alias("failed_offset"))


def used_bodies(feed: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Counted pages of every run with their used body, joined back by ``fetch_id``.

    Rows of runs whose scan failed keep a null body for the failed pages and carry
    ``failed_offset``; callers decide whether to drop those runs or fail.
    """
    pages = counted_pages(feed) if pages is None else pages
    bodies = feed.filter(F.col("http_status") == 200).select(F.col("fetch_id").alias("used_fetch_id"), "body")
    return pages.join(bodies, "used_fetch_id", "left")


def run_scan_ok(feed: DataFrame) -> DataFrame:
    """Runs whose scan reaches the end of the feed without an exhausted page, empty ones included."""
    return run_ends(page_choices(feed)).filter(F.col("failed_offset").isNull()).select("run_id")


def fail_on_scan_error(df: DataFrame) -> DataFrame:
    """Raise, naming the smallest failed page offset, on any row of a failed run."""
    message = F.concat(
        F.lit("run "), F.col("run_id").cast("string"),
        F.lit(": page at offset "), F.col("failed_offset").cast("string"),
        F.lit(" failed every attempt"),
    )
    # A filter, so that column pruning (as in a bare count) cannot drop the check.
    check = F.when(F.col("failed_offset").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return df.filter(check).drop("failed_offset")


def scan_run(feed: DataFrame, run_id: int) -> DataFrame:
    """The pages one run's scan uses: page_offset, attempts and the used body.

    Fails with the smallest page offset that no attempt fetched when the run cannot
    be read to its end.
    """
    one = feed.filter(F.col("run_id") == F.lit(run_id))
    rows = fail_on_scan_error(used_bodies(one))
    return rows.select("page_offset", "attempts", "body")


# A JSON string, and what tells that Spark would write a value anew: a fraction, an
# exponent, a negative zero, or a value that is itself an array or object.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
REWRITTEN_VALUE = r"[0-9][.eE]|-0|:\s*[\[{]"


def exact_body(body: Column) -> Column:
    """The body with values that Spark would write anew given as strings of their own text.

    Only bodies that have such values leave the JVM.
    """
    as_written = F.pandas_udf(lambda bodies: pd.Series([b if b is None else values_as_text(b) for b in bodies], dtype=object), "string")
    rewritten = F.regexp_like(F.regexp_replace(body, JSON_STRING, ""), F.lit(REWRITTEN_VALUE))
    return F.coalesce(as_written(F.when(rewritten, body)), body)


def page_elements(bodies: DataFrame) -> DataFrame:
    """One row per array element of each used body: run_id, page_offset, pos, _seq and
    the element's JSON text."""
    share_package(bodies.sparkSession)
    exact = bodies.select("run_id", "page_offset", "page_start", exact_body(F.col("body")).alias("body"))
    return exact.select(
        "run_id", "page_offset", "page_start", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "element"),
    ).select(
        "run_id", "page_offset", F.col("pos").cast("int").alias("pos"),
        (F.col("page_start") + F.col("pos")).alias("_seq"), "element",
    )


def record_map(element="element") -> Column:
    """The fields of a JSON object as text, or null for any other value."""
    return F.from_json(element, "map<string,string>")


def parse_objects(elements: DataFrame) -> DataFrame:
    """Parse each element into a string map; an element that is not an object fails.

    Strings are decoded, numbers, booleans and nested values keep their JSON text as
    written, and a JSON null gives a null value.
    """
    m = record_map()
    message = F.concat(
        F.lit("run "), F.col("run_id").cast("string"), F.lit(": record "),
        F.col("_seq").cast("string"), F.lit(" is not a JSON object"),
    )
    check = F.when(m.isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return elements.filter(check).withColumn("record", m).drop("element")


def discover_columns(records: DataFrame) -> DataFrame:
    """Per run, every object key in order of first appearance.

    position ranks keys by (``_seq``, key position); first_seq is the first record that
    carries the key. Keys are reduced per run before the shuffle, so only distinct
    (run, key) pairs are exchanged.
    """
    keys = records.select("run_id", F.col("_seq").alias("page_start"), F.lit(0).alias("pos"),
                          F.posexplode(F.map_keys("record")).alias("kpos", "column_name"))
    return ranked_keys(first_keys(keys))


def body_keys(feed: DataFrame) -> DataFrame:
    """Per accepted attempt and key of its records: the record (``pos``) and place (``kpos``)
    where the key appears first. An element that is no object has the null key alone, which
    no object has.

    An attempt is one row, so its keys are reduced in the task that reads its body.
    """
    elements = feed.filter(is_accepted()).select("fetch_id", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "element"))
    of_record = F.coalesce(F.map_keys(record_map()), F.array(F.lit(None).cast("string")))
    keys = elements.select("fetch_id", "pos", F.posexplode(of_record).alias("kpos", "column_name"))
    place = F.shiftleft(F.col("pos").cast("long"), 32) + F.col("kpos")  # one number, which is aggregated without sorting
    first = keys.groupBy("fetch_id", "column_name").agg(F.min(place).alias("_place"))
    return first.select("fetch_id", "column_name", F.shiftright("_place", 32).alias("pos"),
                        F.col("_place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("kpos"))


def first_keys(keys: DataFrame) -> DataFrame:
    """Per run and key: the record, numbered ``page_start + pos``, and place where it appears first."""
    seq = (F.col("page_start") + F.col("pos")).alias("_seq")
    return keys.groupBy("run_id", "column_name").agg(F.min(F.struct(seq, "kpos")).alias("_first"))


def ranked_keys(first: DataFrame) -> DataFrame:
    """The keys of ``first_keys`` numbered per run in order of first appearance."""
    order = Window.partitionBy("run_id").orderBy(F.col("_first"))
    return first.select(
        "run_id", "column_name",
        F.row_number().over(order).cast("int").alias("position"),
        F.col("_first._seq").alias("first_seq"),
    )


def ordered_keys(columns: DataFrame, required=()) -> list[str]:
    """Column names to project: required names in their order, then the other keys in
    order of first appearance. Only names reach the driver, a few dozen at most."""
    found = columns.groupBy("column_name").agg(F.min(F.struct("position", "run_id")).alias("p"))
    names = [r.column_name for r in found.orderBy("p").collect()]
    head = [c for c in required if c in names]
    return head + [c for c in names if c not in head]


def project_records(records: DataFrame, names, keep=("run_id", "_seq", "page_offset")) -> DataFrame:
    """Spread the record map into one string column per name (null when absent)."""
    return records.select(*keep, *[F.col("record")[F.lit(n)].alias(n) for n in names])


def decoded_records(feed: DataFrame, required=(), names=None) -> tuple[DataFrame, list[str]]:
    """Records of all runs whose scan succeeded, as (frame with a ``record`` map, names)."""
    bodies = used_bodies(feed).filter(F.col("failed_offset").isNull())
    records = parse_objects(page_elements(bodies))
    if names is None:
        names = ordered_keys(discover_columns(records), required)
    return records, list(names)


def first_run(feed: DataFrame) -> int:
    """The earliest run of the landed attempts (one scalar to the driver)."""
    return feed.agg(F.min("run_id")).first()[0]


def run_records(feed: DataFrame, run_id: int) -> DataFrame:
    """Records of one run with their ``record`` map; fails like ``scan_run`` and on an
    element that is not a JSON object."""
    one = feed.filter(F.col("run_id") == F.lit(run_id))
    bodies = fail_on_scan_error(used_bodies(one))
    return parse_objects(page_elements(bodies))


def json_page_decode(feed: DataFrame, run_id: int, required=()) -> DataFrame:
    """One row per JSON object of a run's used pages, numbered ``_seq`` in arrival order,
    with one string column per object key in order of first appearance."""
    records = run_records(feed, run_id)
    names = ordered_keys(discover_columns(records), required)
    return project_records(records, names, keep=("_seq", "page_offset"))


def row_ordinal(feed: DataFrame, run_id: int) -> DataFrame:
    """page_offset, position in the page and the run-wide ordinal of each record."""
    one = feed.filter(F.col("run_id") == F.lit(run_id))
    bodies = fail_on_scan_error(used_bodies(one))
    return page_elements(bodies).select("page_offset", "pos", "_seq")


def page_tables(feed: DataFrame, run_id: int, names) -> DataFrame:
    """Every used page of a run decoded on its own keys and combined by name, as one scan:
    a key a page lacks reads as null from that page's maps, the same as a union of
    per-page tables with missing columns filled."""
    records = run_records(feed, run_id)
    return records.select("page_offset", "pos", *[F.col("record")[F.lit(n)].alias(n) for n in names])
