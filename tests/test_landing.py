"""Landing feed runs: per-run checks, re-landing, and resuming after a stop."""

from __future__ import annotations

import json
import os

import pytest

from caudal import jobs
from caudal.plans import landing
from caudal.sinks.store import TableStore
from caudal.sources import feed as feed_src
from tests.compare import spark_rows

FEED = ("fetch_id bigint, run_id bigint, page_offset bigint, page_limit int, attempt int, "
        "requested_at timestamp, http_status int, body string")


def pages(run, bodies, limit=2):
    """Fetch attempts of one run, one a page; all bodies are made up."""
    return [(run * 100 + i, run, i * limit, limit, 1, None, 200, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]


def test_each_run_fails_for_its_own_cause(spark, scratch_dir):
    feed = spark.createDataFrame(
        pages(1, [[{"a": "1", "b": None}], [{"a": "2"}, {}], []]) + pages(2, [[{"a": 1}], [7]]) + pages(3, [[]])
        + pages(4, [[{"a": 1}]]) + pages(5, [[{"a": 1, "b": 2}], "[1"]), FEED)
    store = TableStore(spark, os.path.join(scratch_dir, "landing"))
    status = {r.run_id: tuple(r)[1:] for r in landing.land_runs(store, feed, ["a", "b"]).collect()}
    assert status == {
        1: ("landed", 2, 3, None, None),
        2: ("failed", 0, 0, None, "record 1 is not a JSON object"),
        3: ("failed", 0, 0, None, "the source returned no records"),
        4: ("failed", 0, 0, None, "required columns missing from every record: b"),
        5: ("failed", 0, 0, 2, "page at offset 2 failed every attempt"),
    }
    rows = landing.read_landed(store, ["a", "b"]).orderBy("_seq").select("run_id", "_seq", "page_offset", "a", "b").collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, "1", None), (1, 1, 2, "2", None), (1, 2, 2, None, None)]
    assert spark_rows(store.read("landing_status")) == spark_rows(landing.land_runs(store, feed, ["a", "b"]))


def test_stopped_landing_goes_on_with_missing_pages(spark, scratch_dir, monkeypatch):
    feed = spark.createDataFrame(pages(1, [[{"a": f"{i}x"}, {"a": f"{i}y"}] for i in range(7)]), FEED)
    store = TableStore(spark, os.path.join(scratch_dir, "landing"))
    decode, decoded = feed_src.parse_objects, []

    def stop_at_third(elements):
        if len(decoded) == 2:
            raise KeyboardInterrupt
        decoded.append(spark_rows(elements.select("page_offset").distinct()))
        return decode(elements)

    monkeypatch.setattr(feed_src, "parse_objects", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        landing.land_runs(store, feed, ["a"], pages_per_commit=2)
    assert landing.read_landed(store, ["a"]).count() == 0  # a run shows whole or not at all
    before = store.parts("landing/run_id=1")
    decoded.clear()
    monkeypatch.setattr(feed_src, "parse_objects", lambda e: (decoded.append(spark_rows(e.select("page_offset").distinct())), decode(e))[1])
    landing.land_runs(store, feed, ["a"], pages_per_commit=2)
    assert sorted(o for rows in decoded for (o,) in rows) == [8, 10, 12]
    assert {p for paths in before.values() for p in paths} <= set(store.parts("landed")["run_id=1"])
    got = landing.read_landed(store, ["a"]).orderBy("_seq").select("_seq", "a").collect()
    assert [tuple(r) for r in got] == [(i, f"{i // 2}{'xy'[i % 2]}") for i in range(14)]


def test_jobs_continue_in_the_folder_of_their_table(spark, sf001):
    for job in (jobs.land_feed_run, jobs.resume_feed_landing):
        first = spark_rows(job(spark, sf001))
        store, _, _ = jobs._landing(spark, sf001)
        version = store.parts("landed")
        assert spark_rows(job(spark, sf001)) == first and store.parts("landed") == version
