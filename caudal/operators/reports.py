"""Summary reports over the landed registry: sites by department and class, by
municipality, provider concentration, approximate distinct counts, drift against the
published table and registry cut-off dates.

Every report starts from whole runs and ends in an aggregation whose partial step
runs before the shuffle. Per-run figures that rows need (run totals, the run cut-off)
are first reduced to one row per run and joined back; ranks are taken over the
distinct count values of a run, not over its providers, so no task ever holds a whole
run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.dates import with_standard_datetime
from caudal.operators.cleaning import all_null, arrivals, clean_sites, q, site_records
from caudal.spec import CONTENT_COLUMNS, DATE_COLUMN, KEY_COLUMN, REGISTRY, SiteSpec

CODE = KEY_COLUMN
DEPT = "departamentodededesc"
CLASS = "claseprestador"
NATURE = "naturalezajuridica"
PROVIDER = "codigoprestador"


def sites_by_department_class(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Sites and distinct providers per run by department, class and legal nature, with
    a subtotal per (run, department) and per run, in one grouping-sets aggregation."""
    sites = site_records(raw, spec=spec).select("run_id", DEPT, CLASS, NATURE, PROVIDER)
    grouped = sites.groupingSets(
        [["run_id", DEPT, CLASS, NATURE], ["run_id", DEPT], ["run_id"]], "run_id", DEPT, CLASS, NATURE
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("sites"),
        F.countDistinct(PROVIDER).alias("providers"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 3, "department").otherwise("run")
    return grouped.select("run_id", level.alias("level"), DEPT, CLASS, NATURE, "sites", "providers")


def sites_by_municipality(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Sites, distinct providers, public sites and ESE sites per run and site municipality."""
    sites = site_records(raw, spec=spec)
    return sites.groupBy("run_id", "municipiosede").agg(
        F.count(F.lit(1)).alias("sites"),
        F.countDistinct(PROVIDER).alias("providers"),
        F.count(F.when(F.col(NATURE) == "Pblica", 1)).alias("public_sites"),
        F.count(F.when(F.col("ese") == "SI", 1)).alias("ese_sites"),
    )


def provider_site_counts(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Providers per run with their sites, departments, share of the run and dense rank.

    The rank of a count is one plus the number of larger distinct counts in the run,
    computed over the distinct counts rather than over all providers. There are few of
    them: k distinct counts take at least k * k / 2 sites.
    """
    sites = site_records(raw, spec=spec)
    per_provider = sites.groupBy("run_id", PROVIDER).agg(
        F.min_by(F.col("nombreprestador"), F.col("_seq")).alias("nombreprestador"),
        F.count(F.lit(1)).alias("sites"),
        F.countDistinct(DEPT).alias("departments"),
    )
    run_totals = sites.groupBy("run_id").agg(F.count(F.lit(1)).alias("_run_rows"))
    counts = per_provider.select("run_id", "sites").distinct()
    ranks = counts.withColumn("rank", F.dense_rank().over(Window.partitionBy("run_id").orderBy(F.desc("sites"))))
    return (
        per_provider.join(F.broadcast(run_totals), "run_id")
        .join(F.broadcast(ranks), ["run_id", "sites"])
        .select(
            "run_id",
            PROVIDER,
            "nombreprestador",
            "sites",
            "departments",
            (F.col("sites") / F.col("_run_rows")).alias("share"),
            F.col("rank").cast("int").alias("rank"),
        )
    )


def approx_distinct_sites_by_department(raw: DataFrame, rsd: float = 0.01, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct clean site codes per run and
    department; ``rsd`` is the relative standard deviation of the estimate."""
    sites = clean_sites(raw, spec=spec)
    return sites.groupBy("run_id", DEPT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col(CODE), rsd=rsd).cast("long").alias("sites_estimate"),
    )


def published_drift(published: DataFrame, raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Each code of the published table or the newest run: published only, run only,
    differs or same, with how many published rows it has.

    The published side is first reduced to its distinct contents per code with their
    counts, so a code published many times over travels as few rows as it has variants.
    """
    cols = [c for c in CONTENT_COLUMNS if c != CODE]
    newest = raw.agg(F.max("run_id").alias("run_id"))
    run = site_records(raw.join(newest, "run_id", "left_semi"), spec=spec).select(
        CODE, *[F.col(q(c)).alias(f"r_{c}") for c in cols]
    ).withColumn("_in_run", F.lit(True))
    variants = published.groupBy(CODE, *cols).agg(F.count(F.lit(1)).alias("_n"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"r_{c}"))
    per_code = variants.join(run, CODE, "full_outer").groupBy(CODE).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("published_rows"),
        F.bool_or(F.col("_in_run").isNotNull()).alias("_in_run"),
        F.bool_or((F.col("_n").isNotNull()) & ~same).alias("_differs"),
    )
    status = (
        F.when(F.col("published_rows") == 0, "run_only")
        .when(~F.col("_in_run"), "published_only")
        .when(F.col("_differs"), "differs")
        .otherwise("same")
    )
    return per_code.select(CODE, status.alias("status"), "published_rows")


def cutoffs(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Non-blank arrivals with the raw cut-off text and its standardized form ``cut_off``."""
    kept = raw.filter(~all_null(raw, spec.data_columns(raw.columns))).select(
        "run_id", "_seq", CODE, F.col(q(DATE_COLUMN)).cast("string").alias("_raw_cut_off")
    )
    return with_standard_datetime(arrivals(kept), "_raw_cut_off", "cut_off")


def run_cut_offs(rows: DataFrame) -> DataFrame:
    """Per run: the most frequent date of ``cut_off``, the latest date on ties."""
    per_date = rows.filter(F.col("cut_off").isNotNull()).groupBy("run_id", F.to_date("cut_off").alias("_d")).count()
    return per_date.groupBy("run_id").agg(F.max(F.struct("count", "_d"))["_d"].alias("run_cut_off"))


def late_cutoff_rows(raw: DataFrame, max_days: int = 31, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Arrivals whose cut-off date is more than ``max_days`` before their run's cut-off.

    The run cut-off table has one row per run, so it is broadcast to the arrivals."""
    rows = cutoffs(raw, spec=spec)
    behind = F.datediff(F.col("run_cut_off"), F.to_date("cut_off"))
    return (
        rows.join(F.broadcast(run_cut_offs(rows)), "run_id")
        .withColumn("days_behind", behind.cast("int"))
        .filter(F.col("days_behind") > max_days)
        .select("run_id", "_seq", CODE, "cut_off", "run_cut_off", "days_behind")
    )


def run_cutoff_summary(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run: the run cut-off, parsed, unparsable and missing cut-offs, and their range.

    A run with nothing but blank rows has zeros."""
    rows = cutoffs(raw, spec=spec)
    counts = rows.groupBy("run_id").agg(
        F.count("cut_off").alias("parsed"),
        F.count(F.when(F.col("_raw_cut_off").isNotNull() & F.col("cut_off").isNull(), 1)).alias("unparsed"),
        F.count(F.when(F.col("_raw_cut_off").isNull(), 1)).alias("missing"),
        F.min("cut_off").alias("earliest"),
        F.max("cut_off").alias("latest"),
    )
    figures = F.broadcast(counts.join(run_cut_offs(rows), "run_id", "left"))
    return raw.select("run_id").distinct().join(figures, "run_id", "left").select(
        "run_id", "run_cut_off", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("parsed", "unparsed", "missing")], "earliest", "latest"
    )


def cutoff_lag_by_department(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run and department: how many days the cut-off of its sites trails the run's.

    A site ahead of the run counts with a negative lag, one without a date has none."""
    usual = F.broadcast(run_cut_offs(cutoffs(raw, spec=spec)))
    sites = site_records(raw, spec=spec).select("run_id", DEPT, DATE_COLUMN).join(usual, "run_id", "left")
    lagging = sites.withColumn("lag", F.datediff("run_cut_off", F.to_date(DATE_COLUMN)))
    return lagging.groupBy("run_id", DEPT).agg(
        F.max("run_cut_off").alias("run_cut_off"), F.count(F.lit(1)).alias("sites"), F.count_if(F.col("lag").isNull()).alias("undated_sites"),
        F.count_if(F.col("lag") > 0).alias("trailing_sites"), F.mean("lag").alias("mean_lag_days"), F.max("lag").cast("int").alias("max_lag_days"))
