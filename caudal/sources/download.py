"""Download one run of a paged feed, retrying failed pages, and land every response.

Pages are requested in waves, since only the feed's empty page tells where it ends. Each
round of a wave asks for all of its pages that have no accepted answer yet, and lands the
answers as fetch attempts before the next round waits and asks again. A download that was
stopped goes on from the attempts that it landed. The driver only handles the offsets of one
wave; bodies go from the source straight to the landing table.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.session import share_package
from caudal.sinks.store import TableStore
from caudal.sources.feed import ATTEMPT_ORDER, FeedRunFailed, element_count

WAITS_S = (0, 10, 20, 40, 80)  # before each attempt at a page
FIRST_WAVE, LARGEST_WAVE = 256, 16_384  # pages
TABLE = "feed_pages"


class ReplayedPages:
    """The answers of an earlier download, given again in the order in which they came.

    A page asked for more often than before gets no answer, one never asked for is empty.
    """

    def __init__(self, attempts: DataFrame):
        order = Window.partitionBy("page_offset").orderBy(*ATTEMPT_ORDER)
        self._places = attempts.select("fetch_id", "page_offset", F.row_number().over(order).alias("attempt"))
        self._answers = attempts.select("fetch_id", "http_status", "body")

    def answers(self, requests: DataFrame) -> DataFrame:
        # (the requests of one round are at most a wave, so their places are few)
        places = requests.join(self._places, ["page_offset", "attempt"], "left")
        known = F.broadcast(places.where("fetch_id is not null"))
        unknown = places.where("fetch_id is null").select(
            "page_offset", "attempt", F.when(F.col("attempt") == 1, 200).alias("http_status"), F.when(F.col("attempt") == 1, "[]").alias("body"))
        return self._answers.join(known, "fetch_id").select("page_offset", "attempt", "http_status", "body").unionByName(unknown)


class LivePages:
    """Answers of a feed address, asked for by the executors over ``connections`` at a time."""

    def __init__(self, address: str, page_limit: int, connections: int = 8, timeout_s: float = 60):
        self._address, self._page_limit, self._connections, self._timeout = address, page_limit, connections, timeout_s

    def answers(self, requests: DataFrame) -> DataFrame:
        share_package(requests.sparkSession)
        address, page_limit, timeout = self._address, self._page_limit, self._timeout

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for page_offset, attempt in zip(*(batch.column(c).to_pylist() for c in ("page_offset", "attempt"))):
                    status, body = fetch(f"{address}?$limit={page_limit}&$offset={page_offset}", timeout)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([page_offset], pa.int64()), pa.array([attempt], pa.int32()), pa.array([status], pa.int32()),
                         pa.array([body], pa.string())], ["page_offset", "attempt", "http_status", "body"])

        return requests.repartition(self._connections, "page_offset").mapInArrow(
            ask, "page_offset long, attempt int, http_status int, body string")


def fetch(url: str, timeout_s: float) -> tuple[int | None, str | None]:
    """Status and text of a response; nulls when none came."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as response:
            return response.status or 200, response.read().decode("utf-8", "replace")  # (files have no status)
    except urllib.error.HTTPError as refused:
        return refused.code, refused.read().decode("utf-8", "replace")
    except OSError:
        return None, None


def _landed(store: TableStore, run_id: int, first: int, end: int) -> dict[int, tuple[int, int | None]]:
    """Per page of a wave: the attempts landed so far, and the records of the accepted one."""
    stored = store.read(TABLE)
    if stored is None:
        return {}
    wave = stored.where((F.col("run_id") == run_id) & (F.col("page_offset") >= first) & (F.col("page_offset") < end))
    records = F.max(F.when(F.col("http_status") == 200, element_count("body")))
    return {r[0]: (r[1], r[2]) for r in wave.groupBy("page_offset").agg(F.max("attempt"), records).collect()}


def download_run(store: TableStore, source, run_id: int, page_limit: int, wait: Callable[[float], None] = time.sleep) -> DataFrame:
    """Every request up to the feed's empty page: ``page_offset, attempt, http_status, body, wait_s``.

    Answers land in the table ``feed_pages`` of ``store``. Fails with the smallest offset
    that none of its attempts fetched, if that comes before the end.
    """
    first, pages = 0, FIRST_WAVE
    while True:
        wave = range(first, first + pages * page_limit, page_limit)
        landed = _landed(store, run_id, wave.start, wave.stop)
        for attempt, pause in enumerate(WAITS_S, 1):
            end = min((o for o, (_, records) in landed.items() if records == 0), default=wave.stop)
            asked = [(o, attempt) for o in wave if o < end and landed.get(o, (0, None))[1] is None and landed.get(o, (0, None))[0] < attempt]
            if asked:
                if pause:
                    wait(pause)
                _land(store, source, run_id, page_limit, asked, pause)
                landed = _landed(store, run_id, wave.start, wave.stop)
        end = min((o for o, (_, records) in landed.items() if records == 0), default=None)
        before_end = range(wave.start, wave.stop if end is None else end, page_limit)
        failed = [o for o in before_end if landed[o][1] is None]
        if failed:
            raise FeedRunFailed(f"run {run_id}: page at offset {failed[0]} failed every attempt")
        if end is not None:
            return store.read(TABLE).where((F.col("run_id") == run_id) & (F.col("page_offset") <= end)).select(
                "page_offset", "attempt", "http_status", "body", "wait_s")
        first, pages = wave.stop, min(pages * 2, LARGEST_WAVE)


def _land(store: TableStore, source, run_id: int, page_limit: int, asked: list[tuple[int, int]], wait_s: int) -> None:
    """Ask the source once for each page and publish its answers as fetch attempts."""
    requests = store.spark.createDataFrame(asked, "page_offset long, attempt int")
    answers = source.answers(requests).select(
        (F.col("page_offset") / page_limit * len(WAITS_S) + F.col("attempt")).cast("long").alias("fetch_id"),
        F.lit(run_id).cast("long").alias("run_id"), "page_offset", F.lit(page_limit).cast("int").alias("page_limit"),
        F.col("attempt").cast("int").alias("attempt"), F.current_timestamp().alias("requested_at"),
        F.col("http_status").cast("int").alias("http_status"), "body", F.lit(wait_s).cast("int").alias("wait_s"))
    store.commit(append={TABLE: store.stage(TABLE, answers)[0]})
