"""Repairs, summaries and linked tables against plain versions over the given tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from caudal import jobs
from caudal.operators import cleaning, locations, reports
from caudal.plans import load, published
from caudal.sinks.store import TableStore
from caudal.sources.tables import read_table, table_path
from caudal.spec import CONTRACT_COLUMNS
from tests import plain
from tests.compare import spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def landed(spark, tables):
    return [r.asDict() for r in read_table(spark, tables, "site_rows").collect()]


@pytest.fixture(scope="module")
def clean(spark, tables):
    return [r.asDict() for r in cleaning.clean_sites(read_table(spark, tables, "site_rows")).collect()]


def rounded(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else str(v) if hasattr(v, "isoformat") else v for v in r) for r in rows)


def test_restored_site_codes(spark, tables, landed):
    expected = Counter(plain.restored_codes(landed))
    assert spark_rows(jobs.restore_missing_site_codes(spark, tables)) == expected and expected


def test_raw_rows_with_restored_codes(spark, tables, landed):
    from caudal.operators import recovery

    raw = read_table(spark, tables, "site_rows")
    rows = recovery.with_restored_codes(raw, recovery.restore_missing_site_codes(raw)).collect()
    codes = {(run, seq): code for run, seq, _, _, code, _ in plain.restored_codes(landed)}
    before = {(r["run_id"], r["_seq"]): r for r in plain.arrivals(landed)}
    assert len(rows) == len(before)
    for r in rows:
        own = before[r["run_id"], r["_seq"]]
        assert r.asDict() == own | {plain.CODE: codes.get((r["run_id"], r["_seq"])) or own[plain.CODE]}


def test_recovered_contacts(spark, tables, clean):
    expected = Counter(plain.recovered_contacts(clean))
    assert spark_rows(jobs.recover_missing_contacts(spark, tables)) == expected and any(r[3] for r in expected)


def test_consolidated_records(spark, tables, landed):
    expected = Counter(plain.consolidated(landed))
    assert spark_rows(jobs.consolidate_site_records(spark, tables)) == expected and any(r[-1] for r in expected)


def test_provider_directory(spark, tables, clean):
    expected = Counter((run, code, *values, sites, conflicts) for (run, code), (values, sites, conflicts) in plain.directory(clean).items())
    assert spark_rows(jobs.provider_directory(spark, tables)) == expected and any(r[-1] for r in expected)


def test_location_conflicts_and_corrections(spark, tables, landed):
    other = [r.asDict() for r in read_table(spark, tables, "site_locations").collect()]
    expected = Counter(plain.location_conflicts(landed + other))
    assert spark_rows(jobs.site_location_conflicts(spark, tables)) == expected and expected
    expected = Counter(plain.corrected_locations({"site_rows": landed, "site_locations": other}))
    assert spark_rows(jobs.correct_site_locations(spark, tables)) == expected and any(r[-1] for r in expected)


def test_cutoff_lag(spark, tables, clean):
    usual = {r.run_id: r.run_cut_off for r in reports.run_cutoff_summary(read_table(spark, tables, "site_rows")).collect()}
    assert spark_rows(jobs.cutoff_lag_by_department(spark, tables)) == rounded(plain.cutoff_lags(clean, usual))


def test_facility_matches(spark, tables, landed, clean):
    newest = max(r["run_id"] for r in landed)
    of_run = lambda rows: [r for r in rows if r["run_id"] == newest]
    listed = [r.asDict() for r in read_table(spark, tables, "published_sites").collect()]
    expected = rounded(plain.matches(listed, of_run(clean), of_run(landed)))
    assert spark_rows(jobs.match_facility_list(spark, tables)) == expected
    assert {r[2] for r in expected} >= {"matched", "unmatched"}


def test_registry_model(spark, tables, clean):
    assert spark_rows(jobs.build_registry_model(spark, tables)) == Counter(plain.registry_model(clean))


@pytest.mark.parametrize("run", [None, 4])
def test_withdrawn_run_equals_replay_without_it(spark, tables, landed, clean, scratch_dir, run):
    raw = read_table(spark, tables, "site_rows")
    gone = run or sorted({r["run_id"] for r in landed})[-2]

    def replay(rows, name):
        store = TableStore(spark, f"{scratch_dir}/{name}")
        store.register(published.TABLE, table_path(tables, "published_sites"))
        return [tuple(r)[:22] for r in load.replay_published_history(store, rows).collect()]

    before, after = replay(raw, "all"), replay(raw.filter(f"run_id != {gone}"), "others")
    store = TableStore(spark, f"{scratch_dir}/withdrawn")
    store.register(published.TABLE, table_path(tables, "published_sites"))
    report = {r[0]: tuple(r)[1:] for r in published.withdraw_run(store, raw, gone).collect()}
    assert Counter(tuple(r) for r in store.read(published.TABLE).select(*CONTRACT_COLUMNS).collect()) == Counter(after)
    key, expected = CONTRACT_COLUMNS.index(plain.CODE), {}
    by_code = lambda rows, code: Counter(r for r in rows if r[key] == code)
    found = plain.sites(clean)
    changed = Counter(before) - Counter(after) | Counter(after) - Counter(before)
    for code in {r[key] for r in changed}:
        n = by_code(after, code).total()
        expected[code] = ("reverted" if n else "removed", n, max((r for r in found if r < gone and code in found[r]), default=None))
    assert report == expected and report
    assert spark_rows(jobs.withdraw_run(spark, tables, run)) == Counter((k, *v) for k, v in report.items())


def test_reloaded_run_equals_replay_with_the_corrected_landing(spark, tables, landed, scratch_dir):
    raw, key = read_table(spark, tables, "site_rows"), CONTRACT_COLUMNS.index(plain.CODE)
    run = sorted({r["run_id"] for r in landed})[-2]
    # made-up corrections: one site renamed, some sites lost, some under new codes
    code = F.col(plain.CODE)
    kind = F.pmod(F.crc32(F.coalesce(code, F.lit(""))), F.lit(5))
    corrected = raw.filter((F.col("run_id") == run) & (kind != 0)).withColumn("nombresede", F.when(kind == 1, "renamed").otherwise(F.col("nombresede"))).withColumn(
        plain.CODE, F.when(kind == 2, F.concat(F.lit("new"), code)).otherwise(code))

    def replay(rows, name):
        store = TableStore(spark, f"{scratch_dir}/{name}")
        store.register(published.TABLE, table_path(tables, "published_sites"))
        return [tuple(r)[:22] for r in load.replay_published_history(store, rows).collect()]

    before, after = replay(raw, "all"), replay(raw.filter(f"run_id != {run}").unionByName(corrected), "corrected")
    store = TableStore(spark, f"{scratch_dir}/reloaded")
    store.register(published.TABLE, table_path(tables, "published_sites"))
    report = {r[0]: tuple(r)[1:] for r in published.reload_corrected_run(store, raw, corrected, run).collect()}
    assert Counter(tuple(r) for r in store.read(published.TABLE).select(*CONTRACT_COLUMNS).collect()) == Counter(after)

    rows_of = {}
    for side, rows in enumerate((before, after)):
        for r in rows:
            rows_of.setdefault(r[key], ([], []))[side].append(r)
    given = {r[0] for r in cleaning.site_records(corrected).select(plain.CODE).collect()}
    expected = {}
    for c, (old, new) in rows_of.items():
        if Counter(old) != Counter(new):
            effect = "added" if not old else "removed" if not new else "corrected" if c in given else "reverted"
            columns = [name for i, name in enumerate(CONTRACT_COLUMNS) if any(a[i] != b[i] for a in old for b in new)]
            expected[c] = (effect, len(old), len(new), columns)
    assert report == expected and {"added", "corrected"} <= {e[0] for e in expected.values()}


def test_reload_repairs_the_newest_run(spark, tables):
    report = jobs.reload_corrected_run(spark, tables).collect()
    assert report and len({r[0] for r in report}) == len(report)


def test_corrected_locations_change_nothing_else(spark, tables):
    raw = read_table(spark, tables, "site_rows")
    fixes = locations.correct_site_locations({"site_rows": raw})
    fixed = {(r.run_id, r["_seq"]): r for r in fixes.collect()}
    before = {(r.run_id, r["_seq"]): r.asDict() for r in raw.collect()}
    rows = locations.with_corrected_locations(raw, fixes).collect()
    assert len(rows) == raw.count() and any(r.corrected_columns for r in fixed.values())
    for r in rows:
        own, fix = before[r.run_id, r["_seq"]], fixed.get((r.run_id, r["_seq"]))
        new = {c: fix[name] for c, name in locations.LOCATION_COLUMNS.items() if c in fix.corrected_columns} if fix else {}
        assert r.asDict() == own | new
