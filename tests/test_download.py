"""Downloading a paged feed: retries, waits, the end of the feed, and restarts."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from caudal import jobs
from caudal.sinks.store import TableStore
from caudal.sources import download
from caudal.sources.feed import FeedRunFailed
from caudal.sources.tables import read_table


def store_in(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, "download"))


def accepted(status, body):
    try:
        return status == 200 and isinstance(json.loads(body), list)
    except (TypeError, ValueError):
        return False


def replay(rows, limit):
    """The requests of a download that gets the answers of ``rows`` again, one by one."""
    answers, out, offset = defaultdict(list), [], 0
    for r in sorted(rows, key=lambda r: (r.page_offset, r.attempt, r.requested_at, r.fetch_id)):
        answers[r.page_offset].append((r.http_status, r.body))
    while True:
        for k in range(5):
            status, body = (answers[offset] + [(None, None)] * 5)[k] if offset in answers else (200, "[]")
            out.append((offset, k + 1, status, body, (0, 10, 20, 40, 80)[k]))
            if accepted(status, body):
                break
        else:
            return offset, out
        if not json.loads(body):
            return None, out
        offset += limit


@pytest.mark.parametrize("wave", [3, 256])
def test_replayed_run(spark, sf01, scratch_dir, monkeypatch, wave):
    monkeypatch.setattr(download, "FIRST_WAVE", wave)
    rows = read_table(spark, sf01, "feed_pages").where("run_id = 5").collect()
    failed, expected = replay(rows, 100)
    assert failed is None
    got = jobs.download_feed(spark, sf01, 5)
    assert sorted(map(tuple, got.collect())) == expected


def test_page_that_is_never_accepted_fails_by_name(spark, sf01):
    failed, _ = replay(read_table(spark, sf01, "feed_pages").where("run_id = 6").collect(), 100)
    with pytest.raises(FeedRunFailed, match=f"offset {failed} "):
        jobs.download_feed(spark, sf01, 6)


class Counted:
    """Gives made-up answers and notes what it was asked."""

    def __init__(self, spark, answers):
        self.spark, self.answers_by_request, self.asked = spark, answers, []

    def answers(self, requests):
        asked = [tuple(r) for r in requests.collect()]
        self.asked += asked
        return self.spark.createDataFrame([(*r, *self.answers_by_request.get(r, (200, "[]"))) for r in asked],
                                          "page_offset long, attempt int, http_status int, body string")


def test_retries_wait_longer_and_a_restart_goes_on(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(download, "FIRST_WAVE", 4)
    answers = {(0, 1): (200, '[{"a":1}]'), (2, 1): (500, "no"), (2, 2): (None, None), (2, 3): (200, '[{"a":2}]'), (4, 1): (200, "[")}
    source, waits = Counted(spark, answers), []

    def stop(seconds):
        waits.append(seconds)
        if len(waits) == 2:
            raise KeyboardInterrupt

    store = store_in(spark, scratch_dir)
    with pytest.raises(KeyboardInterrupt):
        download.download_run(store, source, 1, 2, wait=stop)
    assert waits == [10, 20] and sorted(source.asked) == [(0, 1), (2, 1), (2, 2), (4, 1), (4, 2), (6, 1)][:len(source.asked)]
    done = list(source.asked)
    got = download.download_run(store, source, 1, 2, wait=waits.append)
    assert not set(source.asked[len(done):]) & set(done)
    assert sorted((r.page_offset, r.attempt, r.http_status, r.wait_s) for r in got.collect()) == [
        (0, 1, 200, 0), (2, 1, 500, 0), (2, 2, None, 10), (2, 3, 200, 20), (4, 1, 200, 0), (4, 2, 200, 10)]


def test_live_address(spark, scratch_dir):
    # pages served from files, so that no server is needed
    for offset, records in ((0, [{"a": "é"}]), (1, [{"a": 1.50}]), (2, [])):
        with open(os.path.join(scratch_dir, f"feed.json?$limit=1&$offset={offset}"), "w", encoding="utf-8") as page:
            json.dump(records, page, ensure_ascii=False)
    source = download.LivePages(f"file://{scratch_dir}/feed.json", 1, connections=2)
    got = download.download_run(store_in(spark, scratch_dir), source, 9, 1)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 200, '[{"a": "é"}]', 0), (1, 1, 200, '[{"a": 1.5}]', 0), (2, 1, 200, "[]", 0)]
    assert download.fetch(f"file://{scratch_dir}/missing", 1) == (None, None)
