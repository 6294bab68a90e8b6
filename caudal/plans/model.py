"""Linked reporting tables of the registry: site versions, provider versions, and presence.

A version is a stretch of consecutive runs that all hold a site or provider with equal
values, and is named by its first run. A value that goes missing counts as the last one
known, so it ends no version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators.history import run_sequence
from caudal.operators.providers import PROVIDER, PROVIDER_COLUMNS, provider_directory
from caudal.operators.recovery import named_sites, present
from caudal.session import checkpoint_root
from caudal.sinks.store import TableStore
from caudal.spec import CONTACT_COLUMNS, KEY_COLUMN, REGISTRY, SiteSpec

SITE_COLUMNS = ("codigoprestador", "nombresede", "municipiosede", "departamentodededesc", "municipiosededesc", "direcci_nsede",
                "email_sede", "t_lefonosede")


def with_versions(rows: DataFrame, key: str, columns, runs: DataFrame) -> DataFrame:
    """``rows`` (one per run and key) with missing values filled from earlier runs and the
    ``version`` that covers each run. A key has one row a run, so its windows are short."""
    by_run = Window.partitionBy(key).orderBy("run_index")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(F.broadcast(runs.select("run_id", "run_index")), "run_id")
    filled = placed.select("run_id", "run_index", key, *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns if c != key])
    values = F.struct(*[c for c in columns if c != key])
    follows = (F.lag("run_index").over(by_run) == F.col("run_index") - 1) & F.lag(values).over(by_run).eqNullSafe(values)
    starts = filled.withColumn("_start", F.when(~F.coalesce(follows, F.lit(False)), F.col("run_id")))
    return starts.withColumn("version", F.last("_start", ignorenulls=True).over(so_far)).drop("_start", "run_index")


def version_table(rows: DataFrame, key: str, columns) -> DataFrame:
    """One row per version: its key, number, last run and values."""
    others = [c for c in columns if c != key]
    return rows.groupBy(key, "version").agg(F.max("run_id").alias("last_run"), *[F.any_value(c).alias(c) for c in others])


def build_registry_model(store: TableStore, raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Publish the tables ``site_versions``, ``provider_versions`` and ``presence`` together and
    return the last: per run and site, its provider and the versions of both."""
    checkpoint_root(raw.sparkSession)
    runs = run_sequence(raw)
    values = [present(c, "0" if c in CONTACT_COLUMNS else "nan").alias(c) for c in SITE_COLUMNS]
    sites = with_versions(named_sites(raw, spec).select("run_id", KEY_COLUMN, *values), KEY_COLUMN, SITE_COLUMNS, runs).checkpoint()
    providers = with_versions(provider_directory(raw, spec), PROVIDER, PROVIDER_COLUMNS, runs).checkpoint()
    covering = providers.select("run_id", PROVIDER, F.col("version").alias("provider_version"))
    presence = sites.join(covering, ["run_id", PROVIDER], "left").select(
        "run_id", KEY_COLUMN, F.col("version").alias("site_version"), PROVIDER, "provider_version")
    tables = {"site_versions": version_table(sites, KEY_COLUMN, SITE_COLUMNS),
              "provider_versions": version_table(providers, PROVIDER, PROVIDER_COLUMNS), "presence": presence}
    store.commit(replace={name: store.stage(name, table)[0] for name, table in tables.items()})
    return store.read("presence")
