"""Load plans: publish one run's raw, clean and rejected rows and its audit row.

Every plan writes through a ``TableStore``: new content is first written to folders
nobody reads, and the tables a plan changes are published together by one manifest,
so a failure at any point leaves readers on the previous tables and the audit log
without a new row. Row counts are observed while the rows are written, never by a
second pass; only those counts and the few table names reach the driver.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators import audit, cleaning, quality, sync
from caudal.operators.cleaning import q
from caudal.sinks.store import TableStore
from caudal.sources import feed as feed_src
from caudal.spec import CONTRACT_COLUMNS, REGISTRY, SiteSpec

FIGURES_SCHEMA = "table_name string, rows_written bigint, replaced boolean"


class LoadFailed(Exception):
    """A run that must not be loaded: nothing was published."""


def run_arrivals(raw: DataFrame, run_id: int) -> DataFrame:
    """One row per arrival of run ``run_id`` (landed copies count once)."""
    return cleaning.arrivals(raw.filter(F.col("run_id") == F.lit(run_id)))


def data_only(df: DataFrame, cols=None, spec: SiteSpec = REGISTRY) -> DataFrame:
    """The data columns (or ``cols``) of a frame, without run and arrival bookkeeping."""
    cols = spec.data_columns(df.columns) if cols is None else list(cols)
    return df.select(*[F.col(q(c)) for c in cols])


def raw_table(raw: DataFrame, run_id: int, cols=None, spec: SiteSpec = REGISTRY) -> DataFrame:
    return data_only(run_arrivals(raw, run_id), cols, spec)


def clean_table(raw: DataFrame, run_id: int, cols=None, spec: SiteSpec = REGISTRY) -> DataFrame:
    """The run's clean rows; cleaning keeps one row per code, so landed copies need no step of their own."""
    return data_only(cleaning.clean_sites(raw.filter(F.col("run_id") == F.lit(run_id)), spec=spec), cols, spec)


def replace_unless_empty(store: TableStore, tables: dict[str, DataFrame], keep_when_empty=None) -> DataFrame:
    """Write every table, then publish together those with rows (and every table not
    named in ``keep_when_empty``). Returns table_name, rows_written, replaced."""
    keep_when_empty = set(tables) if keep_when_empty is None else set(keep_when_empty)
    staged, figures = {}, []
    for name, df in tables.items():
        path, rows = store.stage(name, df)
        if rows == 0 and name in keep_when_empty:
            store.discard(path)
            figures.append((name, 0, False))
        else:
            staged[name] = path
            figures.append((name, rows, True))
    if staged:
        store.commit(replace=staged)
    return store.spark.createDataFrame(figures, FIGURES_SCHEMA)


def staging_overwrite(store: TableStore, raw: DataFrame, run_id: int, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Replace the raw and clean staging tables with the run's rows, keeping a stored
    table whose new content is empty."""
    return replace_unless_empty(
        store,
        {
            "staging_datos_crudos": raw_table(raw, run_id, spec=spec),
            "staging_datos_limpios": clean_table(raw, run_id, spec=spec),
        },
    )


def rejects_sink(store: TableStore, raw: DataFrame, run_id: int, rules, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Replace the rejects table with the run's rejected rows and reasons, only when
    some row is rejected; returns the rows written (none when nothing was rejected)."""
    _, rejected = quality.split_rejects(run_arrivals(raw, run_id), rules)
    rows = data_only(rejected, spec.data_columns(rejected.columns), spec)
    path, n = store.stage("rechazos", rows)
    if n == 0:
        store.discard(path)
        return store.spark.createDataFrame([], rows.schema)
    store.commit(replace={"rechazos": path})
    return store.spark.read.parquet(path)


def refresh_if_changed(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish, in one commit, each new table that differs from the stored one (missing,
    other columns or types, or other rows as a multiset). Returns table_name, changed."""
    base, changed, staged = store.manifest()["version"], [], {}
    for name, new in tables.items():
        stored = store.read(name)
        differs = stored is None or not sync.tables_equal(new, stored).first()["equal"]
        changed.append((name, differs))
        if differs:
            staged[name] = store.stage(name, new)[0]
    if staged:
        store.commit(replace=staged, base=base)
    return store.spark.createDataFrame(changed, "table_name string, changed boolean")


def audit_log_append(
    store: TableStore, raw: DataFrame, run_id: int, fuente: str, started, finished, spec: SiteSpec = REGISTRY
) -> DataFrame:
    """Append the run's audit row to ``etl_log`` (created when missing) and return it."""
    base = store.manifest()["version"]
    row = audit.audit_row(run_arrivals(raw, run_id), store.read("etl_log"), fuente, started, finished, spec=spec)
    path, _ = store.stage("etl_log", row)
    store.commit(append={"etl_log": path}, base=base)
    return store.spark.read.parquet(path)


def atomic_load(
    store: TableStore,
    raw_run: DataFrame,
    fuente: str,
    started=None,
    rules=(),
    spec: SiteSpec = REGISTRY,
) -> DataFrame:
    """Publish the run's raw, clean and rejected rows and its audit row in one commit.

    ``raw_run`` holds the arrivals of one run. An empty clean or rejects table keeps
    the stored one. Returns table_name and rows written (1 for the audit row).
    """
    base, started = store.manifest()["version"], started or datetime.now()
    accepted, rejected = quality.split_rejects(raw_run, rules) if rules else (raw_run, None)
    staged, figures = {}, []
    path, n = store.stage("datos_crudos", data_only(raw_run, spec=spec))
    staged["datos_crudos"] = path
    figures.append(("datos_crudos", n))
    clean_path, clean_rows = store.stage("datos_limpios", data_only(cleaning.clean_sites(accepted, spec=spec), spec=spec))
    rejected_rows = 0
    tables = [("datos_limpios", clean_path, clean_rows)]
    if rejected is not None:
        rej_path, rejected_rows = store.stage("rechazos", data_only(rejected, spec.data_columns(rejected.columns), spec))
        tables.append(("rechazos", rej_path, rejected_rows))
    for name, p, rows in tables:
        if rows == 0:
            store.discard(p)
        else:
            staged[name] = p
            figures.append((name, rows))
    row = audit.audit_row(raw_run, store.read("etl_log"), fuente, started, datetime.now(), rejected=rejected_rows, spec=spec)
    log_path, _ = store.stage("etl_log", row)
    store.commit(replace=staged, append={"etl_log": log_path}, base=base)
    figures.append(("etl_log", 1))
    return store.spark.createDataFrame(figures, "table_name string, rows bigint")


def feed_run_rows(feed: DataFrame, run_id: int, required, records: DataFrame | None = None) -> DataFrame:
    """The raw rows of one feed run, checked before anything is written: every page was
    fetched, there is at least one record, and every required column occurs.

    The checks run as one aggregation over the decoded records; only the key names and
    the record count reach the driver. ``records`` may hold the run's decoded records
    already (for instance persisted, so the pages are parsed once).
    """
    records = feed_src.run_records(feed, run_id) if records is None else records
    columns = feed_src.discover_columns(records)
    names = feed_src.ordered_keys(columns, required)
    if not names and records.isEmpty():
        raise LoadFailed(f"run {run_id}: the source returned no records")
    missing = [c for c in required if c not in names]
    if missing:
        raise LoadFailed(f"run {run_id}: required columns missing from every record: {', '.join(missing)}")
    return feed_src.project_records(records, names, keep=("run_id", "_seq"))


def run_etl(store: TableStore, feed: DataFrame, run_id: int, required, fuente: str, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Load one feed run end to end and report rows read, clean, inserted, updated,
    rejected and the elapsed seconds.

    The decoded records are persisted while the columns are checked and the raw rows
    written, so the pages are parsed once; the raw rows are then read back from their
    own folder, so cleaning and the audit row start from stored rows.
    """
    start = time.perf_counter()
    started = datetime.now()
    records = feed_src.run_records(feed, run_id).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw = feed_run_rows(feed, run_id, required, records)
        raw_path, rows_read = store.stage("_landed", raw)
    finally:
        records.unpersist()
    landed = store.spark.read.parquet(raw_path)
    figures = dict(atomic_load(store, landed, fuente, started=started, spec=spec).collect())
    store.discard(raw_path)
    rows_clean = figures.get("datos_limpios", 0)
    result = [(rows_read, rows_clean, rows_read + rows_clean, 0, 0, round(time.perf_counter() - start, 2))]
    return store.spark.createDataFrame(
        result,
        "rows_read bigint, rows_clean bigint, rows_inserted bigint, rows_updated bigint, rows_rejected bigint, elapsed_s double",
    )


def replay_published_history(store: TableStore, raw: DataFrame, table: str = "datos_limpios", spec: SiteSpec = REGISTRY) -> DataFrame:
    """Merge every landed run, in run order, into the stored published table, writing
    the table after each run. Rows carry ``last_action`` (their final merge's action)
    and ``last_run`` (the run that last inserted or updated them).

    Each merged table is written and read back before the next run, so every step
    starts from stored rows and a run's plan never grows with the runs before it.
    """
    runs = [r[0] for r in raw.select("run_id").distinct().orderBy("run_id").collect()]
    current = store.read(table).withColumn("last_run", F.lit(None).cast("long"))
    for run in runs:
        # The merge reads its source three times; a checkpoint computes it once.
        source = cleaning.site_records(run_arrivals(raw, run), spec=spec).select(*[F.col(q(c)) for c in CONTRACT_COLUMNS])
        source = source.checkpoint()
        merged = sync.merge_into(current, source, CONTRACT_COLUMNS, spec.key, carry=["last_run"])
        touched = F.col("_action").isin("inserted", "updated")
        merged = merged.withColumn("last_run", F.when(touched, F.lit(run).cast("long")).otherwise(F.col("last_run")))
        path, _ = store.stage(table, merged)
        store.commit(replace={table: path})
        current = store.spark.read.parquet(path)
    return current.withColumnRenamed("_action", "last_action").select(*CONTRACT_COLUMNS, "last_action", "last_run")
