"""Quality counts, run-to-run changes and normalizers against brute-force Python."""

from __future__ import annotations

import pandas as pd

from caudal import jobs
from caudal.functions import contacts
from caudal.operators import cleaning
from caudal.sources.tables import read_table
from caudal.spec import CONTENT_COLUMNS, CONTRACT_COLUMNS, DATA_COLUMNS, EXTRA_COLUMNS

CODE = "codigohabilitacionsede"


def _arrivals(spark, tables) -> pd.DataFrame:
    return read_table(spark, tables, "site_rows").toPandas().drop_duplicates(["run_id", "_seq"])


def test_counts_match_pandas(spark, sf01):
    df = _arrivals(spark, sf01)
    blank = df[list(DATA_COLUMNS)].isna().all(axis=1)
    got_blank = {r.run_id: (r.arrivals, r.blank_rows, r.kept_rows) for r in jobs.count_blank_rows(spark, sf01).collect()}
    for run, g in df.groupby("run_id"):
        b = int(blank[g.index].sum())
        assert got_blank[run] == (len(g), b, len(g) - b)
    kept = df[~blank]
    got_dups = {r.run_id: (r.rows, r.distinct_codes, r.duplicates, r.null_code_rows) for r in jobs.count_duplicates(spark, sf01).collect()}
    for run, g in kept.groupby("run_id"):
        codes = g[CODE].fillna("\0").nunique()
        assert got_dups[run] == (len(g), codes, len(g) - codes, int(g[CODE].isna().sum()))
    got_nulls = {(r.run_id, r.column_name): r.null_cells for r in jobs.count_null_cells(spark, sf01).collect()}
    for run, g in df.groupby("run_id"):
        carried = list(CONTRACT_COLUMNS) + [c for c in EXTRA_COLUMNS if g[c].notna().any()]
        for c in carried:
            assert got_nulls[(run, c)] == int(g[c].isna().sum())
        assert {c for (r, c) in got_nulls if r == run} == set(carried)


def _sites_by_run(spark, tables) -> dict[int, dict[str, tuple]]:
    sites = cleaning.site_records(read_table(spark, tables, "site_rows")).select("run_id", *CONTRACT_COLUMNS).collect()
    out: dict[int, dict[str, tuple]] = {}
    for r in sites:
        out.setdefault(r.run_id, {})[r[CODE]] = tuple(r[c] for c in CONTRACT_COLUMNS)
    return out


def test_changes_between_runs_match_python(spark, sf001):
    by_run = _sites_by_run(spark, sf001)
    runs = sorted(by_run)
    expected = set()
    content = [c for c in CONTENT_COLUMNS]
    idx = {c: CONTRACT_COLUMNS.index(c) for c in content}
    for prev, run in zip(runs, runs[1:]):
        old, new = by_run[prev], by_run[run]
        for code in set(old) | set(new):
            if code not in old:
                expected.add((run, code, "opened", ()))
            elif code not in new:
                expected.add((run, code, "closed", ()))
            else:
                diff = tuple(c for c in content if old[code][idx[c]] != new[code][idx[c]])
                expected.add((run, code, "changed" if diff else "unchanged", diff))
    got = {(r.run_id, r[CODE], r.change, tuple(r.changed_columns)) for r in jobs.site_changes_between_runs(spark, sf001).collect()}
    assert got == expected


def test_latest_snapshot_matches_python(spark, sf001):
    by_run = _sites_by_run(spark, sf001)
    newest = max(by_run)
    expected = {}
    for run in sorted(by_run):
        for code, row in by_run[run].items():
            expected[code] = row + (run, run == newest)
    got = {r[CODE]: tuple(r) for r in jobs.latest_site_snapshot(spark, sf001).collect()}
    assert got == expected


def test_normalizers_on_made_up_values(spark):
    # Made-up contact and identity values covering the odd spellings each rule handles.
    rows = [
        (" Ana@Example.CO ", "310 555 1234 ext. 12", "800.123.456-7", "5001.0", "05-001-0000-1"),
        ("a@b@c.co", "+57 310 555 1234", "0900123", " 5001 ", "no digits"),
        ("a@x.co; b@x.co", "(604) 444-5566", "-", "76001", None),
        ("   ", "EXT 9", None, "123", "1234567890123"),
        ("user@nodot", None, "12 345", "05001", "A-1"),
    ]
    df = spark.createDataFrame(rows, "email string, phone string, ident string, muni string, code string")
    got = df.select(
        contacts.email_status("email").alias("status"),
        contacts.normalized_email("email").alias("email"),
        contacts.phone_number("phone").alias("number"),
        contacts.phone_extension("phone").alias("ext"),
        contacts.normalized_identification("ident").alias("ident"),
        contacts.normalized_municipality_code("muni").alias("muni"),
        contacts.canonical_site_code("code").alias("code"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("valid", "ana@example.co", "3105551234", "12", "800123456", "05001", "000500100001"),
        ("invalid", None, "3105551234", None, "900123", "05001", None),
        ("multiple", None, "6044445566", None, None, "76001", None),
        ("missing", None, "", "9", None, None, "1234567890123"),
        ("invalid", None, None, None, "12345", "05001", "000000000001"),
    ]


def test_contact_changes_compare_cleaned_contacts(spark, sf001):
    by_run = _sites_by_run(spark, sf001)
    runs = sorted(by_run)
    contacts_cols = ["email_prestador", "telefonoprestador", "email_sede", "t_lefonosede"]
    expected = set()
    for prev, run in zip(runs, runs[1:]):
        for code in set(by_run[prev]) & set(by_run[run]):
            for c in contacts_cols:
                o, n = by_run[prev][code][CONTRACT_COLUMNS.index(c)], by_run[run][code][CONTRACT_COLUMNS.index(c)]
                if o != n:
                    expected.add((run, code, c, o, n))
    got = {tuple(r) for r in jobs.contact_changes(spark, sf001).select("run_id", CODE, "column_name", "old_value", "new_value").collect()}
    assert got == expected


def _turnover_expected(by_run: dict[int, dict[str, tuple]]) -> set[tuple]:
    prov = CONTRACT_COLUMNS.index("codigoprestador")
    runs = sorted(by_run)
    expected = set()
    for prev, run in zip(runs, runs[1:]):
        old, new = by_run[prev], by_run[run]
        p_old = {r[prov] for r in old.values() if r[prov] is not None}
        p_new = {r[prov] for r in new.values() if r[prov] is not None}
        expected.add((
            run, len(p_new - p_old), len(p_old - p_new), len(p_new & p_old),
            len(set(new) - set(old)), len(set(old) - set(new)),
        ))
    return expected


def test_provider_turnover_matches_python(spark, sf001, data_root):
    for tables in (sf001, f"{data_root}/odd"):
        got = {tuple(r) for r in jobs.provider_turnover(spark, tables).collect()}
        assert got == _turnover_expected(_sites_by_run(spark, tables))
