"""Landed site rows read as a stream: continuous cleaning and per-run counters.

Cleaning keeps no state: each batch adds its earliest row per run and raw site code, clean,
and reading back takes the earliest of all batches, so a row that arrives late with a
smaller ``_seq`` replaces the kept one. The counters keep one count per run, raw code and
blank flag in Spark's state store, after dropping repeated ``(run_id, _seq)``, and are read
back as the newest value per key. Either way, a stop and restart from the same checkpoint
neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators.cleaning import all_null, clean_columns, dedup_keep_first, drop_blank_rows, q
from caudal.spec import REGISTRY, SiteSpec
from caudal.streaming.updates import BATCH, latest, write_updates


def first_arrivals(batch: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """The earliest non-blank row of a batch per run and raw code, cleaned.

    ``_raw`` keeps the raw code, as codes that differ may be equal once they are clean."""
    first = dedup_keep_first(drop_blank_rows(batch, spec=spec), spec=spec)
    return clean_columns(first.withColumn("_raw", F.struct(F.col(q(spec.key)).alias("code"))), spec=spec)


def start_clean_sites(stream: DataFrame, sink: str, checkpoint: str, spec: SiteSpec = REGISTRY, trigger=None):
    """Start the continuous cleaning of a site-row stream into ``sink``."""
    writer = write_updates(stream, sink, checkpoint, transform=lambda batch: first_arrivals(batch, spec))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_clean_sites(spark: SparkSession, sink: str) -> DataFrame:
    """The current clean rows: per run and raw code, the earliest row of all batches."""
    return dedup_keep_first(spark.read.parquet(sink), ["_raw"]).drop("_raw", BATCH)


def counter_updates(rows: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Arrival counts per run, raw code and blank flag, repeats of ``(run_id, _seq)``
    dropped however late they come."""
    data = spec.data_columns(rows.columns)
    arrivals = rows.dropDuplicates(["run_id", "_seq"])
    return arrivals.groupBy(
        "run_id", F.col(q(spec.key)).alias("code"), all_null(arrivals, data).alias("blank")
    ).agg(F.count(F.lit(1)).alias("n"))


def start_run_counters(stream: DataFrame, sink: str, checkpoint: str, spec: SiteSpec = REGISTRY, trigger=None):
    writer = write_updates(counter_updates(stream, spec), sink, checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_run_counters(spark: SparkSession, sink: str) -> DataFrame:
    """Per run: arrivals, blank rows, distinct raw codes of non-blank rows (null is one
    code) and the non-blank rows beyond the first per code."""
    counts = latest(spark, sink, ["run_id", "code", "blank"])
    return counts.groupBy("run_id").agg(
        F.sum("n").cast("long").alias("arrivals"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).cast("long").alias("blank_rows"),
        F.count(F.when(~F.col("blank"), 1)).cast("long").alias("distinct_codes"),
        F.coalesce(F.sum(F.when(~F.col("blank"), F.col("n") - 1)), F.lit(0)).cast("long").alias("duplicates"),
    )
