"""One record per provider and run, from what its sites say about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.cleaning import site_records
from caudal.operators.recovery import present
from caudal.spec import CONTACT_COLUMNS, REGISTRY, SiteSpec

PROVIDER = "codigoprestador"
# What the feed says about the provider of a site, in contract order.
PROVIDER_COLUMNS = (
    "nombreprestador", "tipoid", "numeroidentificacion", "naturalezajuridica", "ese", "municipio_prestador", "departamentoprestadordesc",
    "municipioprestadordesc", "direccionprestador", "email_prestador", "telefonoprestador", "claseprestador",
)
# Landed rows per task, and shares in which the sites of one provider are counted.
ROWS_PER_TASK = 50_000
SHARES = 16


def provider_directory(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run and provider: the value that most of its sites give for each provider column,
    the first to arrive on ties, how many sites it has, and the columns on which they differ.

    All columns are counted in one aggregation over (column, value) cells. A site gives many
    cells, so the number of tasks grows with the number of rows: what a task counts does not.
    A provider's sites are first counted in ``SHARES`` shares; so one with very many sites
    arrives as the distinct values of its shares. The result, which is small, is gathered
    from the many tasks again.
    """
    tasks = raw.count() // ROWS_PER_TASK + 1
    sites = site_records(raw, spec=spec).filter(~F.col(PROVIDER).isin("nan", "")).select(
        "run_id", PROVIDER, "_seq", *PROVIDER_COLUMNS, F.pmod(F.hash("_seq"), F.lit(SHARES)).alias("share"))
    cell = lambda name, value: F.struct(F.lit(name).alias("name"), value.alias("value"))
    values = [cell(c, present(c, "0" if c in CONTACT_COLUMNS else "nan")) for c in PROVIDER_COLUMNS]
    cells = sites.repartition(tasks, "run_id", PROVIDER, "share").select(
        "run_id", PROVIDER, "share", "_seq", F.explode(F.array(cell("", F.lit("")), *values)).alias("cell"))
    of_shares = cells.filter("cell.value is not null").groupBy("run_id", PROVIDER, "share", "cell.name", "cell.value").agg(
        F.count(F.lit(1)).alias("n"), F.min("_seq").alias("first"))
    counted = of_shares.repartition(tasks, "run_id", PROVIDER).groupBy("run_id", PROVIDER, "name", "value").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"))
    own = lambda c, value: F.when(F.col("name") == c, value)
    # the least of (-count, first arrival) is the most frequent value, the first one on ties
    best = [F.min(own(c, F.struct((-F.col("n")).alias("less"), "first", "value"))).alias(c) for c in PROVIDER_COLUMNS]
    kinds = [F.count(own(c, F.lit(1))).alias(f"_n_{c}") for c in PROVIDER_COLUMNS]
    per_provider = counted.groupBy("run_id", PROVIDER).agg(F.max(own("", F.col("n"))).alias("sites"), *best, *kinds)
    differing = F.array_compact(F.array(*[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in PROVIDER_COLUMNS]))
    return per_provider.select("run_id", PROVIDER, *[F.col(f"{c}.value").alias(c) for c in PROVIDER_COLUMNS], "sites",
                               differing.alias("conflicting_columns")).hint("rebalance")
