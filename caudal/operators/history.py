"""How the registry changes between landed runs: opened and closed sites, changed
contents and contacts, versioned history, the latest snapshot and provider turnover.

A run's sites are its clean rows, one per *clean* site code (``site_records``). Runs
are compared with the previous run that was landed, not with ``run_id - 1``. The run
list is one row per load, so it stays tiny; the site comparisons are equi-joins on
``(run_id, code)``, where codes are unique after cleaning, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators.cleaning import q, site_records
from caudal.spec import CONTACT_COLUMNS, CONTENT_COLUMNS, CONTRACT_COLUMNS, KEY_COLUMN, REGISTRY, SiteSpec

CODE = KEY_COLUMN


def run_sequence(raw: DataFrame) -> DataFrame:
    """One row per landed run: run_id, the previous run, and its 1-based position."""
    runs = raw.select("run_id").distinct()
    order = Window.orderBy("run_id")
    return runs.select(
        "run_id",
        F.lag("run_id").over(order).alias("prev_run"),
        F.row_number().over(order).alias("run_index"),
        F.lead("run_id").over(order).isNull().alias("is_newest"),
    )


def run_sites(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Clean rows of every run, one per clean site code."""
    return site_records(raw, spec=spec)


def _shift_to_next(sites: DataFrame, runs: DataFrame) -> DataFrame:
    """The sites of each run relabelled with the run that follows it."""
    nxt = runs.filter(F.col("prev_run").isNotNull()).select(F.col("prev_run").alias("run_id"), F.col("run_id").alias("_next"))
    return sites.join(F.broadcast(nxt), "run_id").drop("run_id").withColumnRenamed("_next", "run_id")


def _differing(cols, left: str = "n", right: str = "o") -> Column:
    flags = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in cols]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def paired_runs(raw: DataFrame, cols, how: str = "full_outer", spec: SiteSpec = REGISTRY) -> DataFrame:
    """Each run's sites next to the previous run's, joined on the clean code."""
    runs = run_sequence(raw)
    sites = run_sites(raw, spec).select("run_id", CODE, *[c for c in cols if c != CODE])
    later = sites.join(F.broadcast(runs.filter(F.col("prev_run").isNotNull()).select("run_id")), "run_id", "left_semi")
    prev = _shift_to_next(sites, runs)
    return later.withColumn("_n", F.lit(1)).alias("n").join(prev.withColumn("_o", F.lit(1)).alias("o"), ["run_id", CODE], how)


def site_changes_between_runs(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run after the first and clean code in it or the previous run: opened, closed,
    changed (with the differing content columns) or unchanged."""
    pairs = paired_runs(raw, CONTENT_COLUMNS, spec=spec).withColumn(
        "_diff", _differing([c for c in CONTENT_COLUMNS if c != CODE])
    )
    return pairs.select(
        "run_id", CODE,
        F.when(F.col("_o").isNull(), "opened")
        .when(F.col("_n").isNull(), "closed")
        .when(F.size("_diff") > 0, "changed")
        .otherwise("unchanged").alias("change"),
        F.when(F.col("_o").isNotNull() & F.col("_n").isNotNull(), F.col("_diff"))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def contact_changes(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run, clean code and contact column whose cleaned value changed since the
    previous run."""
    pairs = paired_runs(raw, CONTACT_COLUMNS, how="inner", spec=spec)
    cells = pairs.select(
        "run_id", CODE,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"o.{c}").alias("old_value"), F.col(f"n.{c}").alias("new_value"))
            for c in CONTACT_COLUMNS
        ])).alias("c"),
    ).select("run_id", CODE, "c.*")
    return cells.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def site_history(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """One version per clean code and span of consecutive runs with equal content.

    A new version starts when the content changes or when the code skipped a run.
    """
    runs = run_sequence(raw)
    content = [c for c in CONTENT_COLUMNS if c != CODE]
    sites = run_sites(raw, spec).select("run_id", CODE, *content).join(F.broadcast(runs.select("run_id", "run_index")), "run_id")
    w = Window.partitionBy(CODE).orderBy("run_index")
    body = F.struct(*content)
    starts = sites.withColumn(
        "_new",
        (
            F.lag("run_index").over(w).isNull()
            | (F.lag("run_index").over(w) != F.col("run_index") - 1)
            | ~F.lag(body).over(w).eqNullSafe(body)
        ).cast("int"),
    ).withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = starts.groupBy(CODE, "_version").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
        F.any_value(body).alias("_c"),
    )
    newest = runs.select(F.col("run_id").alias("last_run"), F.col("is_newest").alias("current"))
    return versions.join(F.broadcast(newest), "last_run").select(
        CODE, "first_run", "last_run", "current",
        *[F.col(f"_c.{c}").alias(c) for c in content],
    )


def latest_site_snapshot(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """The clean row of each code from the newest run that holds it, and whether that
    run is the newest landed run."""
    cols = [c for c in CONTRACT_COLUMNS if c != CODE]
    sites = run_sites(raw, spec)
    latest = sites.groupBy(CODE).agg(F.max_by(F.struct("run_id", *[F.col(q(c)) for c in cols]), "run_id").alias("_r"))
    newest = run_sequence(raw).select(F.col("run_id").alias("last_run"), F.col("is_newest").alias("open"))
    return latest.withColumn("last_run", F.col("_r.run_id")).join(F.broadcast(newest), "last_run").select(
        *[F.col(f"_r.{c}").alias(c) if c != CODE else F.col(CODE) for c in CONTRACT_COLUMNS],
        "last_run", "open",
    )


def run_turnover(items: DataFrame, key: str, runs: DataFrame) -> DataFrame:
    """Per run position: keys new in it (absent from the previous run), kept from the
    previous run, and gone (in the previous run, absent from it).

    ``items`` holds one row per (run_id, key). One window per key over its runs finds
    the run before and after each appearance; a key holds at most one row per run, so
    no window partition is large however often a key occurs.
    """
    positions = F.broadcast(runs.select("run_id", "run_index"))
    indexed = items.join(positions, "run_id").select(F.col(q(key)).alias("_key"), "run_index").filter(
        F.col("_key").isNotNull()
    )
    w = Window.partitionBy("_key").orderBy("run_index")
    flagged = indexed.select(
        "run_index",
        F.coalesce(F.lag("run_index").over(w) == F.col("run_index") - 1, F.lit(False)).alias("_kept"),
        F.coalesce(F.lead("run_index").over(w) != F.col("run_index") + 1, F.lit(True)).alias("_leaves"),
    )
    present = flagged.groupBy("run_index").agg(
        F.count_if(~F.col("_kept")).alias("new"), F.count_if(F.col("_kept")).alias("kept")
    )
    gone = flagged.filter(F.col("_leaves")).groupBy((F.col("run_index") + 1).alias("run_index")).agg(
        F.count(F.lit(1)).alias("gone")
    )
    return present.join(gone, "run_index", "full_outer")


def provider_turnover(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run after the first: providers and sites that appear, go or stay.

    A run's providers are the distinct provider codes of its clean sites; a missing
    provider code is not counted as a provider.
    """
    runs = run_sequence(raw)
    sites = run_sites(raw, spec).select("run_id", CODE, "codigoprestador")
    providers = run_turnover(sites.select("run_id", "codigoprestador").distinct(), "codigoprestador", runs)
    codes = run_turnover(sites.select("run_id", CODE), CODE, runs)
    after_first = F.broadcast(runs.filter(F.col("prev_run").isNotNull()).select("run_id", "run_index"))
    return after_first.join(providers, "run_index", "left").join(
        codes.select("run_index", F.col("new").alias("new_sites"), F.col("gone").alias("closed_sites")), "run_index", "left"
    ).select(
        "run_id",
        *[F.coalesce(F.col(a), F.lit(0)).cast("long").alias(b) for a, b in (
            ("new", "new_providers"), ("gone", "gone_providers"), ("kept", "kept_providers"),
            ("new_sites", "new_sites"), ("closed_sites", "closed_sites"),
        )],
    )
