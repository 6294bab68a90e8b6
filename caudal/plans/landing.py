"""Land feed runs as an append-only raw table, partitioned by run.

Each run is checked first, on the fetch attempts and the keys of their records:
every counted page has an accepted attempt, all records are objects, there is at least
one, and every required column occurs. The pages of a run that passes are decoded and
written in groups, and each group is committed by itself: after a stop, the next start
lands only the groups that are missing. Once all are there, one commit makes the run
visible. Landing a run again replaces its rows. Only one status row per run reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.sinks.store import TableStore
from caudal.sources import feed as feed_src
from caudal.spec import EXTRA_COLUMNS

LANDED, LANDING = "landed", "landing"
PAGES_PER_COMMIT = 10_000
STATUS_SCHEMA = "run_id bigint, status string, pages bigint, rows bigint, failed_offset bigint, cause string"


def landed_columns(required) -> list[str]:
    """The landed data columns: the required names, then the known extra fields."""
    return list(required) + [c for c in EXTRA_COLUMNS if c not in required]


def run_checks(pages: DataFrame, feed: DataFrame, required) -> DataFrame:
    """Per run with counted pages: their number, last offset and limit, the failed page offset,
    the records, the first one that is not an object, and the required columns no record has.

    Bodies are reduced to their keys where they are read; none is exchanged for a check."""
    scanned = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"), F.min("failed_offset").alias("failed_offset"), F.coalesce(F.sum("records"), F.lit(0)).alias("rows"),
        F.max("page_offset").alias("last_offset"), F.max("page_limit").alias("page_limit"))
    whole = pages.filter(F.col("failed_offset").isNull()).select("run_id", F.col("used_fetch_id").alias("fetch_id"), "page_start")
    bodies = feed.join(F.broadcast(whole.select("run_id").distinct()), "run_id", "left_semi")  # (those of failed runs aren't decoded)
    keys = feed_src.first_keys(whole.join(feed_src.body_keys(bodies), "fetch_id"))
    per_run = keys.groupBy("run_id").agg(
        F.collect_set("column_name").alias("_keys"), F.min(F.when(F.col("column_name").isNull(), F.col("_first._seq"))).alias("not_object"))
    expected = F.array(*[F.lit(c) for c in required]) if required else F.array().cast("array<string>")
    return scanned.join(per_run, "run_id", "left").select(
        "run_id", "pages", "failed_offset", "last_offset", "page_limit", "rows", "not_object",
        F.filter(expected, lambda c: ~F.coalesce(F.array_contains(F.col("_keys"), c), F.lit(False))).alias("missing"))


def failure(check) -> str | None:
    """Why a run must not land, from its row of ``run_checks`` (None for a run without pages)."""
    if check is None:
        return "the source returned no records"
    if check.failed_offset is not None:
        return f"page at offset {check.failed_offset} failed every attempt"
    if check.not_object is not None:
        return f"record {check.not_object} is not a JSON object"
    if check.rows == 0:
        return "the source returned no records"
    if check.missing:
        return "required columns missing from every record: " + ", ".join(check.missing)
    return None


def landed_runs(store: TableStore) -> dict[int, tuple[int, int]]:
    """Pages and rows of each landed run."""
    figures = store.manifest()["figures"]
    return {int(run.removeprefix("run_id=")): tuple(figures[f"{LANDED}/{run}"]) for run in store.parts(LANDED)}


def _land_run(store: TableStore, feed: DataFrame, pages: DataFrame, check, columns, pages_per_commit: int) -> None:
    """Write the groups of pages of one run that aren't landed yet, then publish the run."""
    run, width = f"run_id={check.run_id}", check.page_limit * pages_per_commit
    own, done = pages.filter(F.col("run_id") == check.run_id), store.parts(f"{LANDING}/{run}")
    for group in range(check.last_offset // width + 1):
        if str(group) in done:
            continue
        some = own.filter(F.floor(F.col("page_offset") / width) == group)
        records = feed_src.parse_objects(feed_src.page_elements(feed_src.used_bodies(feed, some)))
        path, _ = store.stage(f"{LANDED}/{run}", feed_src.project_records(records, columns, keep=("_seq", "page_offset")))
        store.commit(replace={f"{LANDING}/{run}/{group}": path})
    groups = store.parts(f"{LANDING}/{run}")
    store.commit(
        replace={f"{LANDED}/{run}": [path for paths in groups.values() for path in paths]},
        drop=[f"{LANDING}/{run}/{group}" for group in groups], figures={f"{LANDED}/{run}": [check.pages, check.rows]})


def land_runs(store: TableStore, feed: DataFrame, required, relaid: bool = False,
              pages_per_commit: int = PAGES_PER_COMMIT) -> DataFrame:
    """Land the runs that pass their checks; one that fails lands nothing and stops no other.

    Runs landed before are neither checked nor landed again unless ``relaid``, which
    replaces them. Returns the status of every run of the feed, with the cause of each
    failure, and keeps it in the table ``landing_status``.
    """
    runs = [r[0] for r in feed.select("run_id").distinct().orderBy("run_id").collect()]
    known = {} if relaid else landed_runs(store)
    new = feed.filter(F.col("run_id").isin([r for r in runs if r not in known]))
    status = {run: (run, "landed", *known[run], None, None) for run in runs if run in known}
    if len(status) < len(runs):
        pages = feed_src.counted_pages(new)
        checks = {r.run_id: r for r in run_checks(pages, new, required).collect()}
        for run in runs:
            if run in status:
                continue
            check = checks.get(run)
            cause = failure(check)
            if cause:
                status[run] = (run, "failed", 0, 0, check and check.failed_offset, cause)
            else:
                _land_run(store, new, pages, check, landed_columns(required), pages_per_commit)
                status[run] = (run, "landed", check.pages, check.rows, None, None)
        table = store.spark.createDataFrame([status[run] for run in runs], STATUS_SCHEMA)
        store.commit(replace={"landing_status": store.stage("landing_status", table.coalesce(1))[0]})
    return store.spark.createDataFrame([status[run] for run in runs], STATUS_SCHEMA)


def read_landed(store: TableStore, required) -> DataFrame:
    """The landed table: every landed run's rows with ``run_id``, ``_seq``,
    ``page_offset`` and the landed columns."""
    columns = landed_columns(required)
    schema = "_seq bigint, page_offset bigint, " + ", ".join(f"`{c}` string" for c in columns) + ", run_id bigint"
    paths = [path for paths in store.parts(LANDED).values() for path in paths]
    if paths:
        rows = store.spark.read.schema(schema).option("basePath", f"{store.root}/tables/{LANDED}").parquet(*paths)
    else:
        rows = store.spark.createDataFrame([], schema)
    return rows.select("run_id", "_seq", "page_offset", *[F.col(f"`{c}`") for c in columns])
