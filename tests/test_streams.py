"""Streams end with the batch result, whatever the batches and restarts."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from caudal.operators import cleaning, quality
from caudal.sources import feed as feed_src
from caudal.spec import DATA_COLUMNS
from caudal.streaming import feed as feed_stream
from caudal.streaming import sites as site_stream
from tests.compare import spark_rows
from tests.rows import SITE_SCHEMA, site_frame, site_row

FIRST = [
    site_row(1, 5, codigohabilitacionsede="A-1", nombresede=" Sede  Uno ", email_sede=None),
    site_row(1, 6, codigohabilitacionsede="B", fecha_corte_reps="Corte: Mar  5 2024  3:07PM"),
    site_row(1, 7),  # blank row
    site_row(1, 8, codigohabilitacionsede=None, nombresede="sin código"),
    site_row(2, 1, codigohabilitacionsede="A-1", nombresede="otra"),
]
SECOND = [
    site_row(1, 2, codigohabilitacionsede="A-1", nombresede="antes"),  # earlier arrival, late
    site_row(1, 6, codigohabilitacionsede="B", fecha_corte_reps="Corte: Mar  5 2024  3:07PM"),  # repeat
    site_row(1, 9, codigohabilitacionsede=None, nombresede="otra vez"),
    site_row(2, 3, codigohabilitacionsede="B"),
    site_row(2, 4, codigohabilitacionsede="A1"),  # another raw code, the same once clean
]


def _write_files(spark, folder, *batches):
    for i, rows in enumerate(batches):
        site_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _stream(spark, folder):
    return spark.readStream.schema(SITE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_cleaning_with_restart_equals_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    sink, ckpt = os.path.join(scratch_dir, "sites"), os.path.join(scratch_dir, "ckpt")
    _write_files(spark, landing, FIRST)
    site_stream.start_clean_sites(_stream(spark, landing), sink, ckpt).awaitTermination()
    _write_files(spark, landing, SECOND)
    site_stream.start_clean_sites(_stream(spark, landing), sink, ckpt).awaitTermination()
    got = site_stream.read_clean_sites(spark, sink)
    expected = cleaning.clean_sites(site_frame(spark, FIRST + SECOND))
    assert got.columns == expected.columns
    assert spark_rows(got) == spark_rows(expected)
    kept = {r["_seq"] for r in got.filter(F.col("run_id") == 1).collect()}
    assert kept == {2, 6, 8}


def test_stream_counters_with_restart_equal_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    sink, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    _write_files(spark, landing, FIRST)
    site_stream.start_run_counters(_stream(spark, landing), sink, ckpt).awaitTermination()
    _write_files(spark, landing, SECOND + FIRST[:2])  # repeats of earlier arrivals
    site_stream.start_run_counters(_stream(spark, landing), sink, ckpt).awaitTermination()
    got = {r.run_id: tuple(r)[1:] for r in site_stream.read_run_counters(spark, sink).collect()}
    raw = site_frame(spark, FIRST + SECOND)
    blanks = {r.run_id: (r.arrivals, r.blank_rows) for r in quality.count_blank_rows(raw).collect()}
    dups = {r.run_id: (r.distinct_codes, r.duplicates) for r in quality.count_duplicates(raw).collect()}
    assert got == {run: blanks[run] + dups[run] for run in blanks}
    assert got[1] == (6, 1, 3, 2)


FEED_SCHEMA = (
    "fetch_id bigint, run_id bigint, page_offset bigint, page_limit int, attempt int, "
    "requested_at timestamp, http_status int, body string"
)


def _attempt(fetch_id, page, attempt, status, records):
    body = json.dumps(records) if isinstance(records, list) else records
    return (fetch_id, 1, page, 2, attempt, None, status, body)


def test_feed_stream_lands_smallest_accepted_attempt(spark, scratch_dir):
    # Made-up fetch attempts: retries, a late earlier attempt, a cut-off body, failures.
    early = [
        _attempt(1, 0, 2, 200, [{"codigohabilitacionsede": "A", "ese": 1}, {"nombresede": None}]),
        _attempt(2, 2, 1, 500, None),
        _attempt(3, 4, 1, 200, "[{\"codigohabilitacionsede\": \"X\""),  # cut-off body
        _attempt(4, 4, 2, 200, []),
    ] + [_attempt(10 + i, 6, i, 503, None) for i in range(1, 6)]
    late = [
        _attempt(5, 0, 1, 200, [{"codigohabilitacionsede": "Z"}]),  # earlier attempt arrives late
        _attempt(6, 2, 2, 200, [{"codigohabilitacionsede": "B", "otra": "x"}]),
        _attempt(1, 0, 2, 200, [{"codigohabilitacionsede": "A", "ese": 1}, {"nombresede": None}]),  # repeat
    ]
    landing = os.path.join(scratch_dir, "attempts")
    sink, failed, ckpt = (os.path.join(scratch_dir, n) for n in ("records", "failed", "ckpt"))
    for rows in (early, late):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(FEED_SCHEMA).parquet(landing)
        feed_stream.start_feed_landing(stream, sink, failed, ckpt, DATA_COLUMNS).awaitTermination()
    got = feed_stream.read_landed_records(spark, sink, DATA_COLUMNS)
    assert sorted((r.page_offset, r.pos, r.codigohabilitacionsede) for r in got.collect()) == [(0, 0, "Z"), (2, 0, "B")]
    assert got.columns[:3] == ["run_id", "page_offset", "pos"]
    assert [tuple(r) for r in feed_stream.read_exhausted_pages(spark, failed).collect()] == [(1, 6, 5)]


def test_feed_stream_matches_batch_decode_of_every_page(spark, sf01):
    from caudal import jobs

    got = jobs.stream_land_feed_pages(spark, sf01)
    feed = spark.read.parquet(f"{sf01}/feed_pages.parquet")
    used = feed_src.page_choices(feed).filter(F.col("used_fetch_id").isNotNull())
    bodies = used.join(feed.select(F.col("fetch_id").alias("used_fetch_id"), "body"), "used_fetch_id")
    records = bodies.select("run_id", "page_offset", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "e"))
    m = F.from_json("e", "map<string,string>")
    expected = records.select("run_id", "page_offset", F.col("pos").cast("int"), *[m[F.lit(c)].alias(c) for c in DATA_COLUMNS])
    assert spark_rows(got) == spark_rows(expected)
