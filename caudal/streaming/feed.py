"""Fetch attempts read as a stream, landed as decoded site records page by page.

The stream keeps no state. Each batch adds the records of the first accepted attempt that
it holds of a page, and the outcome of every attempt; reading back takes the records of the
page's first accepted attempt of all batches. So an earlier attempt that arrives late
replaces a later one, and a restart from the checkpoint neither loses nor repeats records.
Pages whose attempts all failed are found from the outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.sources.feed import exact_body, is_accepted, record_map
from caudal.streaming.updates import BATCH, write_updates

MAX_ATTEMPTS = 5


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """Whether each attempt was accepted."""
    accepted = F.coalesce(is_accepted(), F.lit(False)).alias("accepted")
    return attempts.select("run_id", "page_offset", "attempt", accepted).distinct()


def page_records(attempts: DataFrame, columns) -> DataFrame:
    """The records of each page's first accepted attempt: run_id, page_offset, attempt,
    fetch_id, pos and one string column per name (null when absent or JSON null, JSON text
    for non-strings). An empty array gives one marker row with a null ``pos``, so that it
    still replaces a later attempt of its page."""
    first = F.min(F.struct("attempt", "fetch_id", "body")).alias("used")
    used = attempts.filter(is_accepted()).groupBy("run_id", "page_offset").agg(first).select(
        "run_id", "page_offset", "used.attempt", "used.fetch_id", exact_body(F.col("used.body")).alias("body"))
    elements = used.select(
        "run_id", "page_offset", "attempt", "fetch_id",
        F.posexplode_outer(F.from_json("body", "array<string>")).alias("pos", "element")
    )
    record = record_map()
    return elements.select(
        "run_id", "page_offset", "attempt", "fetch_id", F.col("pos").cast("int").alias("pos"),
        *[record[F.lit(c)].alias(c) for c in columns],
    )


def start_feed_landing(stream: DataFrame, sink: str, outcomes_sink: str, checkpoint: str, columns, trigger=None):
    """Start landing a stream of fetch attempts into ``sink``, and their outcomes into ``outcomes_sink``."""
    writer = write_updates(
        stream, sink, checkpoint,
        transform=lambda batch: page_records(batch, columns),
        side_outputs={outcomes_sink: attempt_outcomes},
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_landed_records(spark: SparkSession, sink: str, columns) -> DataFrame:
    """The landed records: for every page, those of its first accepted attempt.

    Marker rows of empty pages take part in that choice and are then dropped."""
    schema = f"run_id bigint, page_offset bigint, attempt int, fetch_id bigint, pos int, {BATCH} bigint, "
    stored = spark.read.schema(schema + ", ".join(f"`{c}` string" for c in columns)).parquet(sink)
    version = F.struct("attempt", "fetch_id", BATCH)  # (a repeated attempt may be in several batches)
    first = F.min(version).over(Window.partitionBy("run_id", "page_offset"))
    chosen = stored.withColumn("_first", first).filter((version == F.col("_first")) & F.col("pos").isNotNull())
    return chosen.select("run_id", "page_offset", "pos", *[F.col(f"`{c}`") for c in columns])


def read_exhausted_pages(spark: SparkSession, outcomes_sink: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Pages without an accepted attempt that failed ``max_attempts`` times or more."""
    stored = spark.read.schema("run_id bigint, page_offset bigint, attempt int, accepted boolean").parquet(outcomes_sink)
    pages = stored.groupBy("run_id", "page_offset").agg(
        F.max("accepted").alias("accepted"), F.countDistinct("attempt").alias("failed_attempts"))
    return pages.filter(~F.col("accepted") & (F.col("failed_attempts") >= max_attempts)).drop("accepted")
