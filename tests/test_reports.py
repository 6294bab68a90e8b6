"""Summary reports and the audit log on small rows and on the given tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caudal import jobs
from caudal.operators import audit, cleaning, quality, reports
from caudal.sources.tables import read_table
from tests.rows import site_frame, site_row

LOG_SCHEMA = (
    "id bigint, fecha_inicio timestamp_ntz, fecha_fin timestamp_ntz, fuente string, registros_leidos bigint, "
    "registros_insertados bigint, registros_rechazados bigint, errores string"
)


def test_approximate_distinct_within_five_percent(spark, sf01):
    got = {(r.run_id, r.departamentodededesc): (r.rows, r.sites_estimate) for r in jobs.approx_distinct_sites_by_department(spark, sf01).collect()}
    sites = cleaning.clean_sites(read_table(spark, sf01, "site_rows"))
    exact = sites.groupBy("run_id", "departamentodededesc").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("codigohabilitacionsede").alias("sites")
    )
    expected = {(r.run_id, r.departamentodededesc): (r.rows, r.sites) for r in exact.collect()}
    assert got.keys() == expected.keys()
    for key, (rows, sites) in expected.items():
        assert got[key][0] == rows
        assert abs(got[key][1] - sites) <= 0.05 * sites


def test_published_drift_statuses(spark):
    cols = ["codigohabilitacionsede", "nombresede"]
    published = spark.createDataFrame(
        [("A", "Uno"), ("A", "Uno"), ("B", "Dos"), ("B", "Otro"), ("C", "Tres")],
        ", ".join(f"{c} string" for c in cols),
    ).select(*cols, *[F.lit(None).cast("string").alias(c) for c in reports.CONTENT_COLUMNS if c not in cols])
    raw = site_frame(spark, [
        site_row(1, 0, codigohabilitacionsede="C", nombresede="viejo"),  # older run is ignored
        site_row(2, 0, codigohabilitacionsede="A", nombresede="Uno"),
        site_row(2, 1, codigohabilitacionsede="B", nombresede="Dos"),
        site_row(2, 2, codigohabilitacionsede="D", nombresede="Cuatro"),
    ])
    # Cleaning fills null contacts with '0', so compare against a table holding those.
    published = published.withColumns({c: F.lit("0") for c in ("email_prestador", "telefonoprestador", "email_sede", "t_lefonosede")})
    nan_cols = [c for c in reports.CONTENT_COLUMNS if c not in cols and c not in ("email_prestador", "telefonoprestador", "email_sede", "t_lefonosede")]
    published = published.withColumns({c: F.lit("nan") for c in nan_cols})
    got = {r.codigohabilitacionsede: (r.status, r.published_rows) for r in reports.published_drift(published, raw).collect()}
    assert got == {"A": ("same", 2), "B": ("differs", 2), "C": ("published_only", 1), "D": ("run_only", 0)}


def test_audit_history_gaps_and_days(spark):
    t = dt.datetime
    log = spark.createDataFrame([
        (1, t(2025, 1, 1, 10), t(2025, 1, 1, 10, 0, 30), "f", 10, 18, 0, "null cells: 1, blank rows dropped: 0; duplicates dropped: 2; date column standardized: fecha_corte_reps"),
        (4, t(2025, 1, 3, 9), t(2025, 1, 3, 9, 1), "f", 10, 15, 0, "null cells: 0, blank rows dropped: 1; duplicates dropped: 0; date column failed: bad"),
    ], LOG_SCHEMA)
    got = [tuple(r) for r in audit.audit_history(log).orderBy("id").collect()]
    assert got == [
        (1, t(2025, 1, 1, 10), 30.0, 10, 8, 0, None, True),
        (4, t(2025, 1, 3, 9), 60.0, 10, 5, 2, 1, False),  # 1 day 23 hours is one whole day
    ]
    msgs = [tuple(r) for r in audit.audit_log_messages(log).filter(F.col("id") == 4).orderBy("step").collect()]
    assert msgs == [
        (4, 1, "null cells: 0, blank rows dropped: 1", 0, 1, None, None),
        (4, 2, "duplicates dropped: 0", None, None, 0, None),
        (4, 3, "date column failed: bad", None, None, None, "failed"),
    ]


def test_late_cutoffs_and_run_summary(spark):
    rows = [
        site_row(1, 0, codigohabilitacionsede="A", fecha_corte_reps="Mar 31 2024 1:00PM"),
        site_row(1, 1, codigohabilitacionsede="B", fecha_corte_reps="Mar 31 2024 9:00AM"),
        site_row(1, 2, codigohabilitacionsede="C", fecha_corte_reps="Feb 29 2024 11:59PM"),  # 31 days: not late
        site_row(1, 3, codigohabilitacionsede="D", fecha_corte_reps="Feb 28 2024 0:00AM"),  # not a valid hour
        site_row(1, 4, codigohabilitacionsede="E", fecha_corte_reps="Feb 28 2024 12:00AM"),
        site_row(1, 5, codigohabilitacionsede="F"),
        site_row(1, 5, codigohabilitacionsede="F"),  # landed copy
        site_row(1, 6),  # blank row
    ]
    raw = site_frame(spark, rows)
    late = [tuple(r) for r in reports.late_cutoff_rows(raw).collect()]
    assert late == [(1, 4, "E", "2024-02-28 00:00:00", dt.date(2024, 3, 31), 32)]
    summary = reports.run_cutoff_summary(raw).first()
    assert tuple(summary) == (1, dt.date(2024, 3, 31), 4, 1, 1, "2024-02-28 00:00:00", "2024-03-31 13:00:00")


def test_department_rollup_levels_add_up(spark, sf001):
    out = jobs.sites_by_department_class(spark, sf001)
    per_level = {r.level: r.sites for r in out.groupBy("level").agg(F.sum("sites").alias("sites")).collect()}
    assert per_level["detail"] == per_level["department"] == per_level["run"]
    sites = cleaning.site_records(read_table(spark, sf001, "site_rows")).count()
    assert per_level["run"] == sites


def test_contact_reuse_counts_distinct_providers(spark):
    # Made-up contacts: one switchboard number and one address reused across providers.
    rows = [
        site_row(1, 0, codigoprestador="P1", codigohabilitacionsede="S1", email_prestador="Info@X.co", telefonoprestador="604 555 1000"),
        site_row(1, 1, codigoprestador="P2", codigohabilitacionsede="S2", email_prestador=" info@x.co", t_lefonosede="+57 604 555 1000"),
        site_row(1, 2, codigoprestador="P2", codigohabilitacionsede="S3", email_prestador="info@x.co"),
        site_row(1, 2, codigoprestador="P2", codigohabilitacionsede="S3", email_prestador="info@x.co"),  # landed copy
        site_row(1, 3, codigoprestador="P3", codigohabilitacionsede="S4", email_prestador="not-an-email", telefonoprestador="12345"),
        site_row(1, 4, codigoprestador="P4", codigohabilitacionsede="S5", telefonoprestador="12345"),  # too short
        site_row(1, 5, codigoprestador="", codigohabilitacionsede="S6", email_prestador="info@x.co"),  # no provider
        site_row(1, 6),  # blank row
    ]
    got = {(r.contact_kind, r.contact_value): (r.providers, r.sites, r.rows) for r in quality.contact_reuse(site_frame(spark, rows)).collect()}
    assert got == {("email", "info@x.co"): (2, 3, 3), ("phone", "6045551000"): (2, 2, 2)}


def test_department_code_conflicts_mark_usual_name(spark):
    # Made-up municipality codes and department names; prefix 05 has a stray name.
    rows = [
        site_row(1, 0, municipiosede="5001", departamentodededesc="Antioquia"),
        site_row(1, 1, municipiosede="05001.0", departamentodededesc=" antioquia "),
        site_row(1, 2, municipiosede="05088", departamentodededesc="Bolivar"),
        site_row(1, 3, municipiosede="11001", departamentodededesc="Bogota"),
        site_row(1, 4, municipiosede="x", departamentodededesc="Bolivar"),  # no usable code
        site_row(1, 4, municipiosede="x", departamentodededesc="Bolivar"),  # landed copy
        site_row(1, 5, municipiosede="13001", departamentodededesc="Bolivar"),
        site_row(1, 6, municipiosede="13002", departamentodededesc="Sucre"),  # a tie: smaller name is usual
    ]
    got = {(r.department_prefix, r.department_name): (r.rows, round(r.share, 3), r.usual_name)
           for r in quality.department_code_conflicts(site_frame(spark, rows)).collect()}
    assert got == {
        ("05", "ANTIOQUIA"): (2, 0.667, True),
        ("05", "BOLIVAR"): (1, 0.333, False),
        ("13", "BOLIVAR"): (1, 0.5, True),
        ("13", "SUCRE"): (1, 0.5, False),
    }
