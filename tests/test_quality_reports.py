"""Profiles, conflicts, rejects and histories against plain versions over the given tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from caudal import jobs
from caudal.operators import quality, reports
from caudal.sources.tables import read_table
from caudal.spec import CONTENT_COLUMNS, CONTRACT_COLUMNS, DATA_COLUMNS
from tests import plain
from tests.compare import spark_rows
from tests.plain import CODE
from tests.rows import site_frame, site_row


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def landed(spark, tables):
    return plain.arrivals([r.asDict() for r in read_table(spark, tables, "site_rows").collect()])


def differing(rows, columns):
    return tuple(c for c in columns if len({r[c] for r in rows}) > 1)


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def test_profile_and_long_values(spark, tables, landed):
    profile, drift = Counter(), Counter()
    for run, rows in grouped(landed, lambda r: r["run_id"]).items():
        for c in DATA_COLUMNS:
            values = [r[c] for r in rows if r[c] is not None]
            profile[(run, c, len(values), sum(not v.strip() for v in values), len(set(values)), max(map(len, values), default=None),
                     sum(not v.isascii() for v in values))] += 1
            required = c in CONTRACT_COLUMNS
            drift[run, c, bool(values), required, "ok" if bool(values) == required else "missing" if required else "extra"] += 1
    assert spark_rows(jobs.column_profile(spark, tables)) == profile
    assert spark_rows(jobs.feed_schema_drift(spark, tables)) == drift
    long = Counter((r["run_id"], r["_seq"], c, len(r[c]), r[c][:40]) for r in landed for c in DATA_COLUMNS if r[c] and len(r[c]) > 255)
    assert spark_rows(jobs.long_value_report(spark, tables)) == long


def test_conflicts_and_variants(spark, tables, landed):
    filled = [r for r in landed if r[CODE] is not None]
    expected = Counter()
    for (run, code), rows in grouped(filled, lambda r: (r["run_id"], r[CODE])).items():
        if len(rows) > 1:
            found = differing(rows, DATA_COLUMNS)
            expected[run, code, len(rows), not found, found] += 1
    assert spark_rows(jobs.duplicate_conflicts(spark, tables)) == expected and expected
    variants = Counter()
    for (run, code), rows in grouped(filled, lambda r: (r["run_id"], plain.canonical(r[CODE]))).items():
        forms = sorted({r[CODE] for r in rows})
        if code and len(forms) > 1:
            variants[run, code, tuple(forms), len(rows)] += 1
    assert spark_rows(jobs.key_variant_groups(spark, tables)) == variants
    published = [r.asDict() for r in read_table(spark, tables, "published_sites").collect()]
    conflicts = Counter((code, len(rows), len({tuple(r.values()) for r in rows}), differing(rows, CONTRACT_COLUMNS))
                        for code, rows in grouped(published, lambda r: r[CODE]).items() if len(rows) > 1)
    assert spark_rows(jobs.published_key_conflicts(spark, tables)) == conflicts


def test_rejects(spark, tables, landed):
    def reason(r):
        email = r["email_sede"]
        return "no key" if r[CODE] is None else "bad email" if email is not None and not re.fullmatch(r"\S+@\S+", email) else None

    columns = ["run_id", "_seq", *DATA_COLUMNS]
    expected = Counter((*[r[c] for c in columns], reason(r)) for r in landed)
    assert spark_rows(jobs.split_rejects(spark, tables).select(*columns, "razon_rechazo")) == expected
    newest = max(r["run_id"] for r in landed)
    of_run = Counter({row: n for row, n in expected.items() if row[0] == newest})
    assert spark_rows(jobs.split_rejects(spark, tables, newest).select(*columns, "razon_rechazo")) == of_run
    rejected = Counter(row[2:] for row in of_run.elements() if row[-1])
    assert spark_rows(jobs.rejects_sink(spark, tables).select(*DATA_COLUMNS, "razon_rechazo")) == rejected


def test_site_history(spark, tables):
    sites = plain.sites([r.asDict() for r in jobs.clean_sites(spark, tables).collect()])
    runs, expected, columns = list(sites), Counter(), [c for c in CONTENT_COLUMNS if c != CODE]
    for code in {c for found in sites.values() for c in found}:
        spans = []
        for i, run in enumerate(runs):
            if code in sites[run]:
                values = tuple(sites[run][code][c] for c in columns)
                if spans and spans[-1][2] == values and spans[-1][1] == runs[i - 1]:
                    spans[-1][1] = run
                else:
                    spans.append([run, run, values])
        expected.update((code, first, last, last == runs[-1], *values) for first, last, values in spans)
    assert spark_rows(jobs.site_history(spark, tables)) == expected


def test_inferred_types(spark):
    columns = dict(zip(DATA_COLUMNS, [
        (["05", "-7"], "bigint"), (["1.0", "2e3"], "bigint"), (["1", None], "double"), (["1.5", "2"], "double"), (["1", " 2"], "string"),
        ([None, None], "string"), (["9223372036854775807", "1"], "bigint"), (["9223372036854775808", "1"], "string"),
        (["9223372036854775808", None], "double"), (["99999999999999999999", "0.5"], "double"), (["NaN", "1"], "string")]))
    rows = [site_row(1, i, **{c: values[i] for c, (values, _) in columns.items()}) for i in range(2)]
    found = dict(map(tuple, quality.infer_column_types(site_frame(spark, rows + rows[:1])).collect()))
    assert {c: found[c] for c in columns} == {c: t for c, (_, t) in columns.items()}


def test_cutoff_summary_of_a_blank_run(spark):
    rows = site_frame(spark, [site_row(1, 0), site_row(2, 0, fecha_corte_reps="Corte Mar  2 2026  3:21PM"), site_row(2, 1, ese="SI")])
    found = {r.run_id: tuple(r)[2:] for r in reports.run_cutoff_summary(rows).collect()}
    assert found == {1: (0, 0, 0, None, None), 2: (1, 0, 1, "2026-03-02 15:21:00", "2026-03-02 15:21:00")}
