"""Where sites are: conflicts across runs, and repairs from what other rows say.

Municipality codes are compared as restored five-digit codes, names of municipalities and
departments in upper case with single spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.contacts import normalized_municipality_code, normalized_place_name
from caudal.operators.cleaning import arrivals, clean_key, q
from caudal.session import checkpoint_root
from caudal.spec import REGISTRY, SiteSpec

# Landed location columns and the names under which they are compared.
LOCATION_COLUMNS = {"municipiosede": "municipality_code", "municipiosededesc": "municipality_name", "departamentodededesc": "department"}


def read_locations(rows: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """``run_id, _seq``, the clean site code and the three location values as they compare."""
    name = lambda c: F.nullif(normalized_place_name(c), F.lit(""))
    return rows.select("run_id", "_seq", clean_key(F.col(q(spec.key))).alias(spec.key),
                       normalized_municipality_code("municipiosede").alias("municipality_code"),
                       name("municipiosededesc").alias("municipality_name"), name("departamentodededesc").alias("department"))


def site_location_conflicts(*tables: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Sites for which two runs of any of the tables hold different location values.

    A column conflicts when it has several values and more than one run has any: whichever
    run holds one of them, another run then differs. So sets of distinct values and runs per
    site are enough, and no runs are paired.
    """
    rows = read_locations(tables[0], spec)
    for table in tables[1:]:
        rows = rows.unionByName(read_locations(table, spec))
    columns = list(LOCATION_COLUMNS.values())
    held = lambda c: F.when(F.col(c).isNotNull(), F.col("run_id"))
    sites = rows.filter(~F.col(q(spec.key)).isin("nan", "")).groupBy(q(spec.key)).agg(
        F.size(F.collect_set("run_id")).cast("long").alias("runs"),
        *[F.sort_array(F.collect_set(c)).alias(c) for c in columns],
        *[(F.min(held(c)) < F.max(held(c))).alias(f"_several_{c}") for c in columns])
    conflicts = F.array_compact(F.array(*[
        F.when((F.size(c) > 1) & F.col(f"_several_{c}"), F.lit(landed)) for landed, c in LOCATION_COLUMNS.items()]))
    return sites.withColumn("conflicting_columns", conflicts).filter(F.size("conflicting_columns") > 0).select(
        q(spec.key), "runs", "conflicting_columns", F.col("municipality_code").alias("municipality_codes"),
        F.col("municipality_name").alias("municipality_names"), F.col("department").alias("departments"))


def usual_places(rows: DataFrame) -> DataFrame:
    """Per run and municipality code: its most frequent name and department, the first by code
    point on ties. One row per municipality and run."""
    cells = rows.filter("municipality_code is not null").select("run_id", "municipality_code", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("municipality_name", "department")])).alias("cell"))
    counted = cells.groupBy("run_id", "municipality_code", "cell.kind", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    usual = lambda c: F.min(F.when((F.col("kind") == c) & F.col("value").isNotNull(), F.struct((-F.col("n")).alias("less"), "value")))["value"]
    return counted.groupBy("run_id", "municipality_code").agg(
        usual("municipality_name").alias("usual_name"), usual("department").alias("usual_department"))


def correct_site_locations(tables: dict[str, DataFrame], spec: SiteSpec = REGISTRY) -> DataFrame:
    """Every arrival of ``tables`` (by name) that says where its site is, with the usual name
    and department of its municipality in the run.

    A missing code is restored when only one municipality of the run has the arrival's name
    and department. ``corrected_columns`` are the landed columns that this changes.
    """
    rows = None
    for name, table in tables.items():
        one = arrivals(read_locations(table, spec)).withColumn("source_table", F.lit(name))
        rows = one if rows is None else rows.unionByName(one)
    columns = list(LOCATION_COLUMNS.values())
    checkpoint_root(rows.sparkSession)
    rows = rows.drop(spec.key).filter(F.coalesce(*columns).isNotNull()).checkpoint()  # narrow, and used several times
    usual = usual_places(rows)
    only = usual.groupBy("run_id", F.col("usual_name").alias("municipality_name"), F.col("usual_department").alias("department")).agg(
        F.count(F.lit(1)).alias("_codes"), F.min("municipality_code").alias("_only")).filter("_codes = 1").drop("_codes")
    coded = rows.join(only, ["run_id", "municipality_name", "department"], "left").withColumn("code", F.coalesce("municipality_code", "_only"))
    placed = coded.join(usual.withColumnRenamed("municipality_code", "code"), ["run_id", "code"], "left")
    result = {"municipality_code": F.col("code"), "municipality_name": F.when(F.col("code").isNull(), F.col("municipality_name")).otherwise(F.col("usual_name")),
              "department": F.when(F.col("code").isNull(), F.col("department")).otherwise(F.col("usual_department"))}
    changed = F.array_compact(F.array(*[F.when(~result[c].eqNullSafe(F.col(c)), F.lit(landed)) for landed, c in LOCATION_COLUMNS.items()]))
    return placed.select("source_table", "run_id", "_seq", *[v.alias(c) for c, v in result.items()], changed.alias("corrected_columns"))


def with_corrected_locations(raw: DataFrame, corrected: DataFrame) -> DataFrame:
    """The raw rows with the location values that ``corrected`` (see ``correct_site_locations``,
    rows of this table only) changes; all other values stay as they were landed."""
    fixes = corrected.filter(F.size("corrected_columns") > 0).select(
        "run_id", "_seq", "corrected_columns", *[F.col(c).alias(f"_new_{c}") for c in LOCATION_COLUMNS.values()])
    fixed = {landed: F.when(F.array_contains("corrected_columns", landed), F.col(f"_new_{c}")).otherwise(F.col(q(landed)))
             for landed, c in LOCATION_COLUMNS.items()}
    return raw.join(fixes, ["run_id", "_seq"], "left").withColumns(fixed).select(*[q(c) for c in raw.columns])
