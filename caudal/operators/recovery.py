"""Recover values that a run's rows lack from other rows of the same site or provider.

Values count as missing when they are null, empty or only white space; in clean rows so do
the tokens that cleaning puts in place of a null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.contacts import canonical_site_code, normalized_place_name
from caudal.functions.text import is_blank_text
from caudal.operators.cleaning import all_null, arrivals, q, site_records
from caudal.session import checkpoint_root
from caudal.spec import CONTACT_COLUMNS, DATA_COLUMNS, KEY_COLUMN, REGISTRY, SiteSpec

CODE = KEY_COLUMN


def present(name: str, token: str | None = None) -> Column:
    """The value of a column, or null where it is missing (``token`` also stands for missing)."""
    value = F.col(q(name))
    missing = is_blank_text(value) if token is None else is_blank_text(value) | (value == token)
    return F.when(~missing, value)


def named_sites(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Clean rows of every run, one per clean site code, without missing codes."""
    return site_records(raw, spec=spec).filter(~F.col(q(spec.key)).isin("nan", ""))


# --- site codes ---------------------------------------------------------------------------

def _places(raw: DataFrame, spec: SiteSpec) -> DataFrame:
    """Non-blank arrivals with their canonical code, and provider and address as they compare."""
    same_as = lambda c: F.nullif(normalized_place_name(c), F.lit(""))
    narrow = raw.select(
        "run_id", "_seq", canonical_site_code(spec.key).alias("code"), same_as("codigoprestador").alias("provider"),
        same_as("direcci_nsede").alias("address"), all_null(raw, spec.data_columns(raw.columns)).alias("blank"))
    return arrivals(narrow.filter(~F.col("blank")).drop("blank"))


def code_index(places: DataFrame) -> DataFrame:
    """Per provider and address: how many site codes were seen there, and the only one if so.

    Codes are made distinct in the partial aggregation, so a provider with a tenth of all
    rows reaches the shuffle as its distinct sites.
    """
    seen = places.filter("code is not null and provider is not null and address is not null")
    return seen.select("provider", "address", "code").distinct().groupBy("provider", "address").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("code").alias("only"))


def restore_missing_site_codes(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per non-blank arrival without a site code: the codes that its provider has at the same
    address in any run, the one to restore if there is just one, and whether the arrival's own
    run lacks that site."""
    checkpoint_root(raw.sparkSession)
    places = _places(raw, spec).checkpoint()  # narrow, and used three times
    found = places.filter(F.col("code").isNull()).join(code_index(places), ["provider", "address"], "left").select(
        "run_id", "_seq", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("only")).alias("site_code"))
    carried = places.filter("code is not null").select("run_id", F.col("code").alias("site_code")).distinct().withColumn("_carried", F.lit(True))
    status = F.when(F.col("candidates") == 1, "restored").when(F.col("candidates") > 1, "ambiguous").otherwise("unknown")
    return found.join(carried, ["run_id", "site_code"], "left").select(
        "run_id", "_seq", "candidates", status.alias("status"), "site_code",
        F.when(F.col("site_code").isNotNull(), F.col("_carried").isNull()).alias("missing_from_run"))


def with_restored_codes(raw: DataFrame, restored: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """The raw arrivals with restored codes filled in. Only rows without a code are joined."""
    rows = arrivals(raw)
    has_code = canonical_site_code(q(spec.key)).isNotNull()
    codes = restored.filter("status = 'restored'").select("run_id", "_seq", "site_code")
    filled = rows.filter(~has_code).join(codes, ["run_id", "_seq"], "left").withColumn(spec.key, F.coalesce("site_code", F.col(q(spec.key))))
    return rows.filter(has_code).unionByName(filled.drop("site_code"))


# --- contacts -----------------------------------------------------------------------------

def last_known_contacts(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """The clean sites of every run with ``_known``: per contact column, the last value that is
    not missing in an earlier run, and that run. A site has one row a run, so windows are short."""
    earlier = Window.partitionBy(q(spec.key)).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.last(F.when(present(c, "0").isNotNull(), F.struct(F.col(q(c)).alias("value"), "run_id")), ignorenulls=True).over(earlier).alias(c)
             for c in CONTACT_COLUMNS]
    return named_sites(raw, spec).withColumn("_known", F.struct(*known))


def recover_missing_contacts(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run, site and missing contact: the last known value of an earlier run and that run,
    or nulls."""
    sites = last_known_contacts(raw.select("run_id", "_seq", *[q(c) for c in spec.data_columns(raw.columns)]), spec)
    cells = [F.when(present(c, "0").isNull(), F.struct(
        F.lit(c).alias("column_name"), F.col(f"_known.{c}.value").alias("recovered_value"), F.col(f"_known.{c}.run_id").alias("source_run")))
        for c in CONTACT_COLUMNS]
    return sites.select("run_id", q(spec.key), F.explode(F.array_compact(F.array(*cells))).alias("cell")).select("run_id", q(spec.key), "cell.*")


def with_recovered_contacts(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """The clean sites of every run with missing contacts filled where an earlier run has them."""
    sites = last_known_contacts(raw, spec)
    return sites.withColumns({c: F.coalesce(present(c, "0"), F.col(f"_known.{c}.value"), F.col(q(c))) for c in CONTACT_COLUMNS}).drop("_known")


# --- whole records --------------------------------------------------------------------------

def consolidate_site_records(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run and canonical site code: one record that takes each column from the earliest
    arrival that has it, and the columns that the earliest arrival itself lacks.

    One aggregation; a code repeated many times leaves each map task as one row.
    """
    columns = [c for c in DATA_COLUMNS if c != spec.key and c in raw.columns]
    rows = arrivals(raw.withColumn("site_code", canonical_site_code(q(spec.key))).filter("site_code is not null"))
    first = [F.min(F.when(present(c).isNotNull(), F.struct("_seq", F.col(q(c)).alias("value")))).alias(c) for c in columns]
    records = rows.groupBy("run_id", "site_code").agg(F.count(F.lit(1)).alias("arrivals"), F.min("_seq").alias("_first"), *first)
    gained = F.array_compact(F.array(*[F.when(F.col(f"{q(c)}._seq") > F.col("_first"), F.lit(c)) for c in columns]))
    return records.select("run_id", "site_code", "arrivals", *[F.col(f"{q(c)}.value").alias(c) for c in columns], gained.alias("gained_columns"))
