"""The published site table, stored in buckets of the site code, and its merges.

A merge first finds out, per code, what it would do. Only buckets in which a code is new,
changed or repeated are then written again; the manifest goes on naming the files of all
others. So merging a few sites costs a few buckets, however large the table is.

``catch_up`` merges run after run. Each merge is published together with its audit row and
the record that the run was loaded, so a restart goes on with the first run not yet loaded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators import audit, cleaning
from caudal.operators.cleaning import q
from caudal.plans import landing
from caudal.session import checkpoint_root, materialize
from caudal.sinks.store import TableStore
from caudal.spec import CONTRACT_COLUMNS, REGISTRY, SiteSpec

TABLE = "datos_limpios"
BUCKETS = 32
LOADED = "loaded"
COUNTS = ("rows_read", "rows_clean", "inserted", "updated", "unchanged", "retained")
REPORT_SCHEMA = "run_id bigint, status string, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", cause string"


def bucket_of(code: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(code, F.lit(""))), F.lit(buckets)).cast("int")


@dataclass
class Merge:
    """A merge that is written but not published: the tables to replace, what became of each
    code of the source (``code, _action``), and how many rows each action has."""

    replace: dict[str, str]
    drop: list[str]
    actions: DataFrame
    counts: dict[str, int]


def stage_merge(store: TableStore, source: DataFrame, table: str = TABLE, buckets: int = BUCKETS, spec: SiteSpec = REGISTRY) -> Merge:
    """Merge ``source`` (one row per code) into the stored table by code and write the buckets
    that this changes. A table stored without buckets is written whole once.

    The number of buckets stays that of the first merge, whatever is asked for later.
    """
    checkpoint_root(store.spark)
    stored, columns = store.parts(table), source.columns
    bucketed = bool(stored) and "" not in stored
    buckets = store.manifest()["figures"].get(f"{table}/buckets", buckets) if bucketed else buckets
    in_bucket = bucket_of(F.col(q(spec.key)), buckets)
    source = source.withColumn("_bucket", in_bucket).checkpoint()
    target = store.read(table)
    target = (source.drop("_bucket").limit(0) if target is None else target.select(*[q(c) for c in columns])).withColumn("_bucket", in_bucket)

    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"s.{q(c)}").eqNullSafe(F.col(f"t.{q(c)}"))
    key = F.col(f"s.{q(spec.key)}")
    found = source.alias("s").join(target.alias("t"), key == F.col(f"t.{q(spec.key)}")).groupBy(key.alias("code")).agg(
        F.bool_and(same).alias("same"), F.count(F.lit(1)).alias("copies"))
    action = F.when(F.col("same").isNull(), "inserted").when(F.col("same"), "unchanged").otherwise("updated")
    actions = source.select(F.col(q(spec.key)).alias("code"), "_bucket").join(found, "code", "left").select(
        "code", "_bucket", action.alias("_action"), F.coalesce("copies", F.lit(0)).alias("copies")).checkpoint()
    changed = (F.col("_action") != "unchanged") | (F.col("copies") > 1)
    per_bucket = actions.groupBy("_bucket").agg(
        F.max(changed).alias("changed"), F.sum("copies").alias("copies"),
        *[F.count_if(F.col("_action") == a).alias(a) for a in ("inserted", "updated", "unchanged")]).collect()
    counts = {a: sum(r[a] for r in per_bucket) for a in ("inserted", "updated", "unchanged")}
    counts["retained"] = target.count() - sum(r["copies"] for r in per_bucket)

    touched = [r["_bucket"] for r in per_bucket if r["changed"]] if bucketed else list(range(buckets))
    replace = {}
    if touched:
        if bucketed:  # read no other buckets
            paths = [path for b in touched for path in stored.get(str(b), [])]
            target = store.spark.read.parquet(*paths).withColumn("_bucket", in_bucket) if paths else target.limit(0)
        kept = target.join(source.select(q(spec.key)), spec.key, "left_anti")
        merged = source.filter(F.col("_bucket").isin(touched)).unionByName(kept.select(*source.columns))
        replace = {f"{table}/{b}": path for b, path in store.stage_partitioned(
            table, merged.repartition(len(touched), "_bucket"), "_bucket").items()}
    return Merge(replace, [] if bucketed else [table], actions.select("code", "_action"), counts | {"buckets": buckets})


def publish_merge(store: TableStore, merge: Merge, base: int, table: str = TABLE, append=None, figures=None) -> None:
    """Make a merge visible, together with ``append`` and ``figures``, unless the store changed since ``base``."""
    store.commit(replace=merge.replace, drop=merge.drop, append=append,
                 figures={f"{table}/buckets": merge.counts["buckets"]} | (figures or {}), base=base)


def merge_run_into_published(store: TableStore, raw_run: DataFrame, table: str = TABLE, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Merge one run's sites (one per clean code) into the published table and return it with
    ``_action``: inserted, updated, unchanged, or retained for rows whose code the run lacks."""
    base = store.manifest()["version"]
    source = cleaning.site_records(raw_run, spec=spec).select(*[F.col(q(c)) for c in CONTRACT_COLUMNS])
    merge = stage_merge(store, source, table, spec=spec)
    publish_merge(store, merge, base, table)
    published = store.read(table).select(*[q(c) for c in CONTRACT_COLUMNS])
    return published.join(merge.actions.withColumnRenamed("code", spec.key), spec.key, "left").select(
        *[q(c) for c in CONTRACT_COLUMNS], F.coalesce("_action", F.lit("retained")).alias("_action"))


def catch_up(store: TableStore, landed: DataFrame, feed: DataFrame, required, fuente: str, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Load every run of ``landed`` and ``feed`` that isn't loaded yet, in ascending order.

    Runs found only in the feed are landed first. A run that can't land is 'failed', with its
    cause, and is tried again by the next call. Returns one row per run (``REPORT_SCHEMA``).
    """
    runs_of = lambda df: {r[0] for r in df.select("run_id").distinct().collect()}
    in_landed, in_feed = runs_of(landed), runs_of(feed)
    only_feed = feed.filter(F.col("run_id").isin(sorted(in_feed - in_landed)))
    causes = {r.run_id: r.cause for r in landing.land_runs(store, only_feed, required).collect()} if in_feed - in_landed else {}
    from_feed = landing.read_landed(store, required).drop("page_offset")
    report = []
    for run in sorted(in_landed | in_feed):
        figures = store.manifest()["figures"].get(f"{LOADED}/{run}")
        if causes.get(run):
            report.append((run, "failed", *[0] * len(COUNTS), causes[run]))
            continue
        if figures is None:
            rows = landed if run in in_landed else from_feed
            figures = _load(store, rows.filter(F.col("run_id") == run), run, fuente, spec)
        report.append((run, "loaded", *[figures[c] for c in COUNTS], None))
    return store.spark.createDataFrame(report, REPORT_SCHEMA)


def _load(store: TableStore, raw_run: DataFrame, run: int, fuente: str, spec: SiteSpec) -> dict[str, int]:
    """Merge one run, append its audit row and record the run as loaded, in one commit.

    ``raw_run`` may hold landed copies: cleaning keeps one row per code, and the audit counts
    each arrival once. So whole rows are exchanged only for cleaning."""
    base, started = store.manifest()["version"], datetime.now()
    source = cleaning.site_records(raw_run, spec=spec).select(*[F.col(q(c)) for c in CONTRACT_COLUMNS])
    merge = stage_merge(store, source, spec=spec)
    row = audit.audit_row(raw_run, store.read("etl_log"), fuente, started, datetime.now(), spec=spec).checkpoint()
    read, inserted = row.select("registros_leidos", "registros_insertados").first()
    figures = {"rows_read": read, "rows_clean": inserted - read} | merge.counts
    publish_merge(store, merge, base, append={"etl_log": store.stage("etl_log", row)[0]}, figures={f"{LOADED}/{run}": figures})
    return figures


def merged_in_order(sites: DataFrame, first: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """What merging the runs of ``sites`` one after the other into ``first`` leaves: each code's
    row of its newest run, and the first rows of all other codes."""
    order = Window.partitionBy(q(spec.key)).orderBy(F.desc("run_id"))
    newest = sites.withColumn("_n", F.row_number().over(order)).filter("_n = 1").drop("_n")
    return newest.unionByName(first.join(newest.select(q(spec.key)), spec.key, "left_anti"))


def _first_rows(store: TableStore, table: str) -> DataFrame:
    return store.read(table).select(F.lit(None).cast("long").alias("run_id"), *[q(c) for c in CONTRACT_COLUMNS])


def withdraw_run(store: TableStore, landed: DataFrame, run_id: int, table: str = TABLE, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Publish the table as if ``run_id`` had never been merged, and report the codes this changes.

    ``store`` holds the table as it was before the first run of ``landed``. Merging runs in
    order leaves each code with its row of the newest run that has it, or else with the rows
    it had at first. So the table without a run needs no replay: it is each code's newest row
    among the other runs, and the first table's rows of all other codes.
    """
    checkpoint_root(store.spark)
    base, columns = store.manifest()["version"], [q(c) for c in CONTRACT_COLUMNS]
    sites = cleaning.site_records(landed, spec=spec).select("run_id", *columns)
    key = q(spec.key)
    path, _ = store.stage(table, merged_in_order(sites.filter(F.col("run_id") != run_id), _first_rows(store, table), spec))
    after = store.spark.read.parquet(path)

    later = sites.filter(F.col("run_id") > run_id).select(key).distinct()
    gone = sites.filter(F.col("run_id") == run_id).join(later, spec.key, "left_anti").select(
        key, F.struct(*columns).alias("withdrawn"))
    found = gone.join(after.select(key, "run_id", F.struct(*columns).alias("row")), spec.key, "left").groupBy(key).agg(
        F.count("row").alias("rows_after"), F.max("run_id").alias("restored_run"),
        F.bool_and(F.col("row").eqNullSafe(F.col("withdrawn"))).alias("_same"))
    report = found.filter(~(F.col("_same") & (F.col("rows_after") == 1))).select(
        key, F.when(F.col("rows_after") == 0, "removed").otherwise("reverted").alias("effect"), "rows_after", "restored_run").checkpoint()
    store.commit(replace={table: path}, base=base)
    return report


def reload_corrected_run(store: TableStore, landed: DataFrame, corrected: DataFrame, run_id: int, table: str = TABLE,
                         spec: SiteSpec = REGISTRY) -> DataFrame:
    """Publish the table as if ``run_id`` had been landed as ``corrected``, and report the codes this changes.

    ``store`` holds the table as it was before the first run of ``landed``; later runs keep
    their effect. ``corrected`` holds the run's raw rows; without any, the run is taken out.
    Per code whose rows change: ``effect`` ('added' or 'removed' where it has no rows before or
    after, 'reverted' to earlier rows where only the old landing has it, else 'corrected'), its
    rows before and after, and the columns in which they differ.
    """
    base, columns, key = store.manifest()["version"], [q(c) for c in CONTRACT_COLUMNS], q(spec.key)
    clean = lambda rows: cleaning.site_records(rows, spec=spec).select("run_id", *columns)
    sites = materialize(clean(landed), "reload-sites")
    new = materialize(clean(corrected.filter(F.col("run_id") == run_id)), "reload-corrected")
    first = _first_rows(store, table)
    path, _ = store.stage(table, merged_in_order(sites.filter(F.col("run_id") != run_id).unionByName(new), first, spec))

    row = F.struct(*columns)
    later = sites.filter(F.col("run_id") > run_id).select(key).distinct()
    differ = materialize(
        sites.filter(F.col("run_id") == run_id).select(key, row.alias("old")).join(new.select(key, row.alias("new")), spec.key, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new"))).join(later, spec.key, "left_anti"), "reload-differences")
    # where one landing lacks the code, the rows that earlier runs left stand in for it
    lacking = differ.filter("old is null or new is null")
    of_lacking = lambda rows: rows.join(lacking.select(key), spec.key, "left_semi")
    earlier = merged_in_order(of_lacking(sites.filter(F.col("run_id") < run_id)), of_lacking(first), spec).select(key, row.alias("other"))
    pairs = differ.filter("old is not null and new is not null").withColumn("other", F.col("new")).unionByName(
        lacking.join(earlier, spec.key, "left"))
    one = F.coalesce("old", "new")
    differs = [F.bool_or(F.col("other").isNotNull() & ~one[c].eqNullSafe(F.col("other")[c])).alias(f"_differs_{c}") for c in CONTRACT_COLUMNS]
    found = pairs.groupBy(key).agg(
        F.bool_or(F.col("old").isNotNull()).alias("_old"), F.bool_or(F.col("new").isNotNull()).alias("_new"),
        F.count("other").alias("_others"), *differs)
    changed = F.array_compact(F.array(*[F.when(F.col(f"_differs_{c}"), F.lit(c)) for c in CONTRACT_COLUMNS]))
    before, after = (F.when(F.col(c), F.lit(1).cast("long")).otherwise(F.col("_others")) for c in ("_old", "_new"))
    effect = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").when(~F.col("_new"), "reverted").otherwise("corrected")
    report = found.withColumns({"rows_before": before, "rows_after": after, "changed_columns": changed}).filter(
        (F.col("rows_before") != F.col("rows_after")) | (F.size("changed_columns") > 0)).select(
        key, effect.alias("effect"), "rows_before", "rows_after", "changed_columns")
    report = materialize(report, "reload-report")
    store.commit(replace={table: path}, base=base)
    return report
