"""One callable per job, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` is a folder of landed Parquet tables (``site_rows``, ``feed_pages``,
``published_sites``, ``etl_log``, ``column_contract``). Jobs that write do so under the
session's shared checkpoint folder: loads in a new folder each time, streams, landings and
``catch_up_published_sites`` in one that belongs to the input table, so that calling them
again goes on where they stopped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions import dates, text
from caudal.functions.contacts import normalized_municipality_code
from caudal.operators import audit, cleaning, entities, feed_health, history, locations, matching, providers, quality, recovery, reports, sync
from caudal.plans import landing, load, model, published
from caudal.sinks.store import TableStore
from caudal.sources import download
from caudal.sources import feed as feed_src
from caudal.sources import tables
from caudal.streaming import feed as feed_stream
from caudal.streaming import sites as site_stream
from caudal.spec import CONTRACT_COLUMNS, DATA_COLUMNS
from caudal.session import job_folder, progress_folder
from caudal.sources.tables import read_table, table_path


def _site_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_rows")


def _arrival_values(spark, tables_dir, col: str) -> DataFrame:
    rows = _site_rows(spark, tables_dir).select("run_id", "_seq", col)
    return cleaning.arrivals(rows)


# --- cleaning -----------------------------------------------------------------------

def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed arrivals with at least one non-null data column, unchanged."""
    return cleaning.drop_blank_rows(cleaning.arrivals(_site_rows(spark, tables_dir)))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and raw site code, the earliest non-blank arrival."""
    raw = _site_rows(spark, tables_dir)
    return cleaning.dedup_keep_first(cleaning.drop_blank_rows(raw))


def standardize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arrival with its text columns scrubbed; contacts and the date unchanged."""
    return cleaning.standardize_text(cleaning.arrivals(_site_rows(spark, tables_dir)))


def fill_contact_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arrival with null contacts replaced by the text 0."""
    return cleaning.fill_contact_nulls(cleaning.arrivals(_site_rows(spark, tables_dir)))


def standardize_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival's cut-off text next to its standard date-time string."""
    rows = _arrival_values(spark, tables_dir, "fecha_corte_reps")
    pairs = rows.select("run_id", "_seq", F.col("fecha_corte_reps").alias("cut_off_raw"))
    return dates.with_standard_datetime(pairs, "cut_off_raw", "fecha_corte_reps")


def to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site name as text, with nan for null."""
    rows = _arrival_values(spark, tables_dir, "nombresede")
    return rows.select(
        "run_id", "_seq",
        F.col("nombresede").alias("nombresede_raw"),
        text.to_text("nombresede").alias("nombresede_text"),
    )


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site address without white space at its ends."""
    rows = _arrival_values(spark, tables_dir, "direcci_nsede")
    return rows.select(
        "run_id", "_seq",
        F.col("direcci_nsede").alias("direcci_nsede_raw"),
        text.strip_whitespace("direcci_nsede").alias("direcci_nsede_stripped"),
    )


def remove_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider name reduced to ASCII letters, digits and white space."""
    rows = _arrival_values(spark, tables_dir, "nombreprestador")
    return rows.select(
        "run_id", "_seq",
        F.col("nombreprestador").alias("nombreprestador_raw"),
        text.remove_symbols("nombreprestador").alias("nombreprestador_clean"),
    )


def extract_datetime_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cut-off value with the date-time text found inside it."""
    rows = _arrival_values(spark, tables_dir, "fecha_corte_reps")
    return rows.select(
        "run_id", "_seq",
        F.col("fecha_corte_reps").alias("cut_off_raw"),
        dates.extract_datetime_text("fecha_corte_reps").alias("cut_off_text"),
    )


def parse_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extracted cut-off text parsed to a zone-free timestamp."""
    rows = _arrival_values(spark, tables_dir, "fecha_corte_reps")
    extracted = rows.select("run_id", "_seq", dates.extract_datetime_text("fecha_corte_reps").alias("cut_off_text"))
    return extracted.withColumn("cut_off_at", dates.parse_datetime("cut_off_text"))


def format_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed cut-off timestamp written as YYYY-MM-DD HH:MM:SS."""
    rows = _arrival_values(spark, tables_dir, "fecha_corte_reps")
    extracted = rows.select("run_id", "_seq", dates.extract_datetime_text("fecha_corte_reps").alias("_text"))
    parsed = extracted.select("run_id", "_seq", dates.parse_datetime("_text").alias("cut_off_at"))
    return parsed.withColumn("fecha_corte_reps", dates.format_datetime("cut_off_at"))


def _of_run(rows: DataFrame, run_id: int | None) -> DataFrame:
    return rows if run_id is None else rows.filter(F.col("run_id") == F.lit(run_id))


def clean_sites(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The clean site rows of one landed run, or of every run, each cleaned on its own."""
    return cleaning.clean_sites(_of_run(_site_rows(spark, tables_dir), run_id))


# --- data-quality counts and reports -----------------------------------------------

def _contract(spark, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_contract")


def count_null_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and carried data column, null cells over all arrivals."""
    return quality.count_null_cells(_site_rows(spark, tables_dir), _contract(spark, tables_dir))


def count_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: arrivals, all-null arrivals and kept arrivals."""
    return quality.count_blank_rows(_site_rows(spark, tables_dir))


def count_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: non-blank arrivals, raw-code groups and the rows beyond the first."""
    return quality.count_duplicates(_site_rows(spark, tables_dir))


def transformation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run the ordered cleaning messages and the joined log text of the audit row."""
    return quality.transformation_log(_site_rows(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows read, clean, inserted, updated and rejected."""
    return quality.run_report(_site_rows(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and data column: non-null, blank, distinct, longest and non-ASCII figures."""
    return quality.column_profile(_site_rows(spark, tables_dir))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and data column: carried, in the contract, and extra or missing."""
    return quality.feed_schema_drift(_site_rows(spark, tables_dir), _contract(spark, tables_dir))


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data column over all arrivals: bigint, double or string."""
    return quality.infer_column_types(_site_rows(spark, tables_dir))


def long_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival values longer than 255 code points, per column."""
    return quality.long_value_report(_site_rows(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw site codes repeated in a run and the columns their copies disagree on."""
    return quality.duplicate_conflicts(_site_rows(spark, tables_dir))


def published_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site codes repeated in the published table and the columns that differ."""
    return quality.published_key_conflicts(read_table(spark, tables_dir, "published_sites"))


def key_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw site codes of a run that share one canonical code."""
    return quality.key_variant_groups(_site_rows(spark, tables_dir))


def email_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and normalized address of each raw email of each arrival."""
    return quality.email_validity(_site_rows(spark, tables_dir))


def phone_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dialable number and extension of each raw phone of each arrival."""
    return quality.phone_normalization(_site_rows(spark, tables_dir))


def identification_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized identification numbers with their raw spellings and provider codes."""
    return quality.identification_normalization(_site_rows(spark, tables_dir))


def municipality_code_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restored five-digit site municipality codes with raw spellings and names."""
    return quality.municipality_code_normalization(_site_rows(spark, tables_dir))


def split_rejects(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Label every arrival (of one run, or of all) with the first failing rule.

    Rows are labelled once and written as two outputs, accepted and rejected rows."""
    rows = cleaning.arrivals(_of_run(_site_rows(spark, tables_dir), run_id))
    labelled = quality.label_rejects(rows, [quality.no_key_rule(), quality.bad_email_rule()])
    folder = job_folder(spark, "split-rejects")
    outcome = F.when(F.col("razon_rechazo").isNull(), "accepted").otherwise("rejected")
    labelled.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(folder)
    return spark.read.schema(labelled.schema.add("outcome", "string")).parquet(folder).drop("outcome")


# --- the paged feed -------------------------------------------------------------------

def _feed(spark, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_pages")


def paged_json_scan(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The used response of each counted page of one run (the earliest run by default)."""
    feed = _feed(spark, tables_dir)
    return feed_src.scan_run(feed, feed_src.first_run(feed) if run_id is None else run_id)


def json_page_decode(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's used pages decoded into raw records numbered in arrival order."""
    feed = _feed(spark, tables_dir)
    run = feed_src.first_run(feed) if run_id is None else run_id
    return feed_src.json_page_decode(feed, run, required=CONTRACT_COLUMNS)


def row_ordinal(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Run-wide ordinal of every record of one run's used pages."""
    feed = _feed(spark, tables_dir)
    return feed_src.row_ordinal(feed, feed_src.first_run(feed) if run_id is None else run_id)


def union_pages(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's pages decoded page by page and combined by column name."""
    feed = _feed(spark, tables_dir)
    run = feed_src.first_run(feed) if run_id is None else run_id
    return feed_src.page_tables(feed, run, DATA_COLUMNS)


def page_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per used page, short mid-feed pages and per-run totals."""
    return feed_health.page_record_counts(_feed(spark, tables_dir))


def page_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: pages, attempts and failures by kind."""
    return feed_health.page_fetch_health(_feed(spark, tables_dir))


def exhausted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that no attempt fetched."""
    return feed_health.exhausted_pages(_feed(spark, tables_dir))


def retry_backoff_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retry with its wait and the required back-off."""
    return feed_health.retry_backoff_check(_feed(spark, tables_dir))


def late_fetch_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts stored after an attempt with a later request time."""
    return feed_health.late_fetch_attempts(_feed(spark, tables_dir))


def require_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: records returned by the scan and whether there is at least one."""
    return feed_health.require_rows(_feed(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decodable run: contract columns missing from every record."""
    return feed_health.require_columns(_feed(spark, tables_dir), _contract(spark, tables_dir))


def feed_column_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decodable run: keys in order of first appearance, marked when required."""
    return feed_health.feed_column_discovery(_feed(spark, tables_dir), _contract(spark, tables_dir))


# --- changes between runs -------------------------------------------------------------

def site_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and clean code: opened, closed, changed or unchanged since the previous run."""
    return history.site_changes_between_runs(_site_rows(spark, tables_dir))


def contact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose cleaned value changed since the previous run."""
    return history.contact_changes(_site_rows(spark, tables_dir))


def site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One version per site and span of consecutive runs with equal content."""
    return history.site_history(_site_rows(spark, tables_dir))


def latest_site_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest clean record of every site ever landed."""
    return history.latest_site_snapshot(_site_rows(spark, tables_dir))


def provider_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: providers and sites that appear, go or stay."""
    return history.provider_turnover(_site_rows(spark, tables_dir))


# --- registry summaries ---------------------------------------------------------------

def sites_by_department_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites and providers per run by department, class and legal nature, with subtotals."""
    return reports.sites_by_department_class(_site_rows(spark, tables_dir))


def sites_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites, providers, public and ESE sites per run and site municipality."""
    return reports.sites_by_municipality(_site_rows(spark, tables_dir))


def provider_site_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers per run ranked by their number of sites."""
    return reports.provider_site_counts(_site_rows(spark, tables_dir))


def approx_distinct_sites_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clean site codes per run and department."""
    return reports.approx_distinct_sites_by_department(_site_rows(spark, tables_dir))


def published_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes only published, only in the newest run, or in both with equal or other values."""
    return reports.published_drift(read_table(spark, tables_dir, "published_sites"), _site_rows(spark, tables_dir))


def late_cutoff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals whose cut-off is more than a month behind their run's usual cut-off."""
    return reports.late_cutoff_rows(_site_rows(spark, tables_dir))


def run_cutoff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: usual cut-off date, parsed, unparsable and missing cut-offs, and range."""
    return reports.run_cutoff_summary(_site_rows(spark, tables_dir))


# --- the audit log ----------------------------------------------------------------------

def audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed loads with duration, clean rows, id gaps and days between loads."""
    return audit.audit_history(read_table(spark, tables_dir, "etl_log"))


def audit_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning messages of every audit row, split and with their figures."""
    return audit.audit_log_messages(read_table(spark, tables_dir, "etl_log"))


# --- stored tables and loads --------------------------------------------------------------
#
# Loads write to a new table store under the shared checkpoint folder; the landed
# published table and audit log are registered there as the stored state, without
# copying. Jobs that take a run load the newest landed run.

def _store(spark: SparkSession, tables_dir: str, name: str, published_as: str | None = None, log: bool = False) -> TableStore:
    store = TableStore(spark, job_folder(spark, name))
    if published_as:
        store.register(published_as, table_path(tables_dir, "published_sites"))
    if log:
        store.register("etl_log", table_path(tables_dir, "etl_log"))
    return store


def _newest_run(raw: DataFrame) -> int:
    """The highest landed run id (one scalar to the driver)."""
    return raw.agg(F.max("run_id")).first()[0]


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the stored published site table."""
    return tables.table_scan(spark, tables_dir, "published_sites")


def tables_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the published table equals the newest run's clean sites as a multiset."""
    raw = _site_rows(spark, tables_dir)
    right = load.clean_table(raw, _newest_run(raw), CONTRACT_COLUMNS)
    return sync.tables_equal(read_table(spark, tables_dir, "published_sites"), right)


def staging_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw and clean staging tables with the newest run's rows."""
    raw = _site_rows(spark, tables_dir)
    return load.staging_overwrite(_store(spark, tables_dir, "staging"), raw, _newest_run(raw))


def rejects_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the rejects table with the newest run's rows that fail the no-key or
    bad-email rule, with their reason."""
    raw = _site_rows(spark, tables_dir)
    rules = [quality.no_key_rule(), quality.bad_email_rule()]
    return load.rejects_sink(_store(spark, tables_dir, "rejects"), raw, _newest_run(raw), rules)


def merge_run_into_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the newest run's sites into the published table and publish the result."""
    raw = _site_rows(spark, tables_dir)
    store = _store(spark, tables_dir, "merge", published_as="datos_limpios")
    return published.merge_run_into_published(store, load.run_arrivals(raw, _newest_run(raw)))


def refresh_if_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace raw, clean and rejects tables of the newest run only where they changed:
    the stored raw table is the previous run's, the stored clean one is the published
    table and no rejects table is stored yet."""
    raw = _site_rows(spark, tables_dir)
    run = _newest_run(raw)
    store = _store(spark, tables_dir, "refresh", published_as="datos_limpios")
    previous = raw.filter(F.col("run_id") < run).agg(F.max("run_id")).first()[0]
    if previous == run - 1:
        store.commit(replace={"datos_crudos": store.stage("datos_crudos", load.raw_table(raw, previous, CONTRACT_COLUMNS))[0]})
    new = load.raw_table(raw, run, CONTRACT_COLUMNS)
    return load.refresh_if_changed(
        store,
        {
            "datos_crudos": new,
            "datos_limpios": load.clean_table(raw, run, CONTRACT_COLUMNS),
            "rechazos": new.filter(F.lit(False)),
        },
    )


def audit_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the newest run's audit row to the audit log and return it."""
    raw = _site_rows(spark, tables_dir)
    store = _store(spark, tables_dir, "audit", log=True)
    now = datetime.now()
    return load.audit_log_append(store, raw, _newest_run(raw), table_path(tables_dir, "site_rows"), now, now)


def atomic_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the newest run's raw, clean and rejects tables and audit row together."""
    raw = _site_rows(spark, tables_dir)
    store = _store(spark, tables_dir, "load", log=True)
    return load.atomic_load(store, load.run_arrivals(raw, _newest_run(raw)), table_path(tables_dir, "site_rows"))


def run_etl(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Load one feed run (the earliest by default) end to end and report its counts."""
    feed = _feed(spark, tables_dir)
    run = feed_src.first_run(feed) if run_id is None else run_id
    store = _store(spark, tables_dir, "etl", log=True)
    required = feed_health.contract_names(_contract(spark, tables_dir))
    return load.run_etl(store, feed, run, required, table_path(tables_dir, "feed_pages"))


# --- streams ------------------------------------------------------------------------------
#
# Each stream job runs its query over everything landed since its last call (an
# available-now trigger) and returns the result read back from its output. Checkpoint and
# output stay in a folder that belongs to the input table. Started with a processing-time
# trigger instead, the same queries keep their output current as rows arrive.

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_folder(spark: SparkSession, tables_dir: str, name: str, table: str) -> str:
    """The folder of one stream over a table; state goes to RocksDB unless the session chose a
    state store, since per-key state grows with the landed rows."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBackedStateStoreProvider" in (spark.conf.get(key, "") or "HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    return progress_folder(spark, name, table_path(tables_dir, table))


def stream_clean_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean site rows continuously; the result equals the batch cleaning of every run."""
    folder = _stream_folder(spark, tables_dir, "stream-clean", "site_rows")
    stream = tables.stream_table(spark, tables_dir, "site_rows")
    site_stream.start_clean_sites(stream, f"{folder}/sites", f"{folder}/checkpoint").awaitTermination()
    return site_stream.read_clean_sites(spark, f"{folder}/sites")


def stream_run_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run arrivals, blank rows, distinct codes and duplicates of the landing stream."""
    folder = _stream_folder(spark, tables_dir, "stream-counters", "site_rows")
    stream = tables.stream_table(spark, tables_dir, "site_rows")
    site_stream.start_run_counters(stream, f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
    return site_stream.read_run_counters(spark, f"{folder}/counts")


def stream_land_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded site records of every accepted page of the fetch-attempt stream."""
    folder = _stream_folder(spark, tables_dir, "stream-feed", "feed_pages")
    stream = tables.stream_table(spark, tables_dir, "feed_pages")
    feed_stream.start_feed_landing(
        stream, f"{folder}/records", f"{folder}/outcomes", f"{folder}/checkpoint", DATA_COLUMNS
    ).awaitTermination()
    return feed_stream.read_landed_records(spark, f"{folder}/records", DATA_COLUMNS)


# --- landing the feed ----------------------------------------------------------------------

def _landing(spark: SparkSession, tables_dir: str) -> tuple[TableStore, DataFrame, list[str]]:
    """The store that the feed's runs land in, the feed and its required columns."""
    store = TableStore(spark, progress_folder(spark, "landing", table_path(tables_dir, "feed_pages")))
    return store, _feed(spark, tables_dir), feed_health.contract_names(_contract(spark, tables_dir))


def land_feed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every feed run that passes its checks as raw rows partitioned by run.

    Why other runs failed is kept beside them in the table ``landing_status``."""
    store, feed, required = _landing(spark, tables_dir)
    landing.land_runs(store, feed, required)
    return landing.read_landed(store, required)


def resume_feed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Go on with the landing of feed runs where it stopped, and report every run.

    Runs and groups of pages that were committed before are not landed again."""
    store, feed, required = _landing(spark, tables_dir)
    return landing.land_runs(store, feed, required).drop("cause")


def download_feed(spark: SparkSession, tables_dir: str, run_id: int | None = None, address: str | None = None,
                  page_limit: int = 1000) -> DataFrame:
    """Download one run of the feed and land every response.

    Pages come from ``address`` when it is given, and otherwise again from the landed
    attempts of ``run_id`` (the earliest run by default)."""
    store = TableStore(spark, job_folder(spark, "download"))
    feed = _feed(spark, tables_dir)
    run = feed_src.first_run(feed) if run_id is None else run_id
    if address:
        return download.download_run(store, download.LivePages(address, page_limit), run, page_limit)
    attempts = feed.filter(F.col("run_id") == F.lit(run))
    page_limit = attempts.agg(F.max("page_limit")).first()[0]
    return download.download_run(store, download.ReplayedPages(attempts), run, page_limit, wait=lambda seconds: None)


def catch_up_published_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every run that isn't loaded yet into the published site table, run after run.

    The causes of failed runs are in the table ``landing_status`` of the same store."""
    store = TableStore(spark, progress_folder(spark, "catch-up", table_path(tables_dir, "published_sites")))
    if not store.exists("etl_log"):
        store.commit(replace={published.TABLE: table_path(tables_dir, "published_sites"), "etl_log": table_path(tables_dir, "etl_log")}, base=0)
    required = feed_health.contract_names(_contract(spark, tables_dir))
    report = published.catch_up(store, _site_rows(spark, tables_dir), _feed(spark, tables_dir), required, table_path(tables_dir, "site_rows"))
    return report.drop("cause")


def replay_published_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table after merging every landed run into it in run order."""
    store = _store(spark, tables_dir, "replay", published_as="datos_limpios")
    return load.replay_published_history(store, _site_rows(spark, tables_dir))


def provider_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider codes of the newest run grouped into legal entities through shared
    identification numbers or emails."""
    raw = _site_rows(spark, tables_dir)
    newest = raw.filter(F.col("run_id") == F.lit(_newest_run(raw)))
    return entities.provider_entities(newest)


def contact_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails and phone numbers shared by several providers in a run."""
    return quality.contact_reuse(_site_rows(spark, tables_dir))


def department_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department names that disagree with the department prefix of site municipality codes."""
    return quality.department_code_conflicts(_site_rows(spark, tables_dir))


# --- repairs and linked tables ---------------------------------------------------------------

def restore_missing_site_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site codes for rows that arrived without one, found by provider and address.

    The raw rows of every run with restored codes are written as ``restored_site_rows``."""
    raw = _site_rows(spark, tables_dir)
    folder = job_folder(spark, "restored-codes")
    recovery.restore_missing_site_codes(raw).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    recovery.with_restored_codes(raw, codes).write.partitionBy("run_id").parquet(f"{folder}/restored_site_rows")
    return codes


def recover_missing_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails and phones that a run's clean sites lack, from the nearest earlier run.

    The clean sites of every run with recovered contacts are written as ``completed_sites``."""
    raw = _site_rows(spark, tables_dir)
    recovery.with_recovered_contacts(raw).write.partitionBy("run_id").parquet(f"{job_folder(spark, 'recovered-contacts')}/completed_sites")
    return recovery.recover_missing_contacts(raw)


def consolidate_site_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete record per run and site, merged from all of its rows."""
    return recovery.consolidate_site_records(_site_rows(spark, tables_dir))


def provider_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per run and provider, with the values that most of its sites give."""
    return providers.provider_directory(_site_rows(spark, tables_dir))


def site_location_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites whose municipality or department differs between runs of either landed table."""
    return locations.site_location_conflicts(_site_rows(spark, tables_dir), read_table(spark, tables_dir, "site_locations"))


def correct_site_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipality and department of every landed row, repaired from the rows of its run."""
    return locations.correct_site_locations({name: read_table(spark, tables_dir, name) for name in ("site_rows", "site_locations")})


def cutoff_lag_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the registry cut-off of each department's sites trails that of the run."""
    return reports.cutoff_lag_by_department(_site_rows(spark, tables_dir))


def match_facility_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site codes of the newest run for the facilities of the published table, by name and place."""
    raw = _site_rows(spark, tables_dir)
    listed = read_table(spark, tables_dir, "published_sites").withColumn("municipality_code", normalized_municipality_code("municipiosede"))
    newest = raw.filter(F.col("run_id") == F.lit(_newest_run(raw)))
    return matching.match_facilities(matching.facility_names(listed), matching.registered_names(newest))


def build_registry_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site versions, provider versions and the presence of each site per run, as linked tables."""
    return model.build_registry_model(TableStore(spark, job_folder(spark, "model")), _site_rows(spark, tables_dir))


def withdraw_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Take one run (the second newest by default) out of the published site table."""
    raw = _site_rows(spark, tables_dir)
    if run_id is None:
        run_id = raw.filter(F.col("run_id") < F.lit(_newest_run(raw))).agg(F.max("run_id")).first()[0]
    return published.withdraw_run(_store(spark, tables_dir, "withdraw", published_as=published.TABLE), raw, run_id)


def reload_corrected_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Repair the landed rows of one run (the newest by default) and load it again in its place.

    Missing site codes are restored and locations corrected from what other rows say."""
    raw = _site_rows(spark, tables_dir)
    run_id = _newest_run(raw) if run_id is None else run_id
    of_run = raw.filter(F.col("run_id") == run_id)
    placed = locations.with_corrected_locations(of_run, locations.correct_site_locations({"site_rows": of_run}))
    codes = recovery.restore_missing_site_codes(raw).filter(F.col("run_id") == run_id)
    store = _store(spark, tables_dir, "reload", published_as=published.TABLE)
    return published.reload_corrected_run(store, raw, recovery.with_restored_codes(placed, codes), run_id)
