"""Merging, comparing and publishing tables through the table store."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caudal.operators import cleaning, sync
from caudal.plans import load
from caudal.sinks.store import StoreConflict, TableStore
from caudal.sources.tables import read_table, table_path
from caudal.spec import CONTRACT_COLUMNS
from tests.rows import site_frame, site_row

TWO = "k string, v string"


def store_in(spark, scratch_dir, name="store") -> TableStore:
    return TableStore(spark, os.path.join(scratch_dir, name))


def test_merge_actions_and_repeated_target_rows(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "1"), ("c", "1"), ("c", "2"), ("d", None), ("d", None)], TWO)
    source = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "1"), ("e", "9")], TWO)
    got = Counter(tuple(r) for r in sync.merge_into(target, source, ["k", "v"], "k").collect())
    assert got == Counter({
        ("a", "1", "unchanged"): 1,
        ("b", "2", "updated"): 1,
        ("c", "1", "updated"): 1,  # one of its target rows differs
        ("e", "9", "inserted"): 1,
        ("d", None, "retained"): 2,  # repeated untouched rows stay repeated
    })


def test_tables_equal_counts_repeats_and_nulls(spark):
    left = spark.createDataFrame([("a", None), ("a", None), ("b", "1")], TWO)
    right = spark.createDataFrame([("a", None), ("b", "1"), ("c", "1")], TWO)
    row = sync.tables_equal(left, right).first()
    assert (row.equal, row.only_left, row.only_right) == (False, 1, 1)
    assert sync.tables_equal(left, left.orderBy(F.desc("k"))).first().equal
    other = spark.createDataFrame([("a", 1)], "k string, v int")
    row = sync.tables_equal(left, other).first()
    assert (row.equal, row.only_left, row.only_right) == (False, None, None)


def test_failed_load_publishes_nothing(spark, scratch_dir):
    store = store_in(spark, scratch_dir)
    store.register("etl_log", f"{scratch_dir}/log")
    spark.createDataFrame([(7, "x")], "id bigint, errores string").write.parquet(f"{scratch_dir}/log")
    before = store.manifest()
    rows = site_frame(spark, [site_row(1, 0, codigohabilitacionsede="A", email_sede="a@x.co")])
    broken = rows.withColumn("codigoprestador", F.raise_error(F.lit("source went away")).cast("string"))
    with pytest.raises(Exception, match="source went away"):
        load.atomic_load(store, broken, "test")
    assert store.manifest() == before
    assert store.read("etl_log").count() == 1


def test_atomic_load_skips_empty_clean_table_and_appends_audit_row(spark, scratch_dir, sf001):
    store = store_in(spark, scratch_dir)
    store.register("etl_log", table_path(sf001, "etl_log"))
    store.register("datos_limpios", table_path(sf001, "published_sites"))
    blank_only = site_frame(spark, [site_row(9, 0), site_row(9, 1)])
    figures = dict(load.atomic_load(store, blank_only, "test").collect())
    assert figures == {"datos_crudos": 2, "etl_log": 1}
    assert store.manifest()["tables"]["datos_limpios"] == [table_path(sf001, "published_sites")]
    log = store.read("etl_log")
    top = log.orderBy(F.desc("id")).first()
    assert top.id == read_table(spark, sf001, "etl_log").agg(F.max("id")).first()[0] + 1
    assert top.registros_leidos == 2 and top.registros_insertados == 2
    # 22 contract columns of two rows; the extra fields count only where a run carries them.
    assert top.errores == "null cells: 44, blank rows dropped: 2; duplicates dropped: 0; date column standardized: fecha_corte_reps"


def test_audit_row_starts_at_one_without_a_log(spark, scratch_dir):
    store = store_in(spark, scratch_dir)
    rows = site_frame(spark, [site_row(3, 0, codigohabilitacionsede="A"), site_row(3, 1, codigohabilitacionsede="A")])
    out = load.audit_log_append(store, rows, 3, "test", "2025-01-01 10:00:00", "2025-01-01 10:05:00").first()
    assert (out.id, out.registros_leidos, out.registros_insertados) == (1, 2, 3)
    assert str(out.fecha_fin) == "2025-01-01 10:05:00"


def test_staging_keeps_stored_table_when_new_one_is_empty(spark, scratch_dir):
    store = store_in(spark, scratch_dir)
    rows = site_frame(spark, [site_row(1, 0, codigohabilitacionsede="A"), site_row(2, 0)])
    first = {r.table_name: (r.rows_written, r.replaced) for r in load.staging_overwrite(store, rows, 1).collect()}
    assert first == {"staging_datos_crudos": (1, True), "staging_datos_limpios": (1, True)}
    kept = store.manifest()["tables"]["staging_datos_limpios"]
    second = {r.table_name: (r.rows_written, r.replaced) for r in load.staging_overwrite(store, rows, 2).collect()}
    assert second == {"staging_datos_crudos": (1, True), "staging_datos_limpios": (0, False)}
    assert store.manifest()["tables"]["staging_datos_limpios"] == kept


def test_refresh_replaces_only_changed_tables(spark, scratch_dir):
    store = store_in(spark, scratch_dir)
    a = spark.createDataFrame([("a", "1"), ("a", "1")], TWO)
    first = dict(load.refresh_if_changed(store, {"t1": a, "t2": a.filter(F.lit(False))}).collect())
    assert first == {"t1": True, "t2": True}
    assert store.read("t2").count() == 0
    version = store.manifest()["version"]
    again = dict(load.refresh_if_changed(store, {"t1": a, "t2": a.filter(F.lit(False))}).collect())
    assert again == {"t1": False, "t2": False}
    assert store.manifest()["version"] == version
    changed = dict(load.refresh_if_changed(store, {"t1": a.limit(1), "t2": a.filter(F.lit(False))}).collect())
    assert changed == {"t1": True, "t2": False}


def _python_merge(table, source):
    """Sequential merge of one run into a list of (row, action, last_run) by code."""
    code = CONTRACT_COLUMNS.index("codigohabilitacionsede")
    by_code = {}
    for row, _, last in table:
        by_code.setdefault(row[code], []).append((row, last))
    out = []
    src_codes = set()
    for row, run in source:
        src_codes.add(row[code])
        old = by_code.get(row[code])
        if old is None:
            out.append((row, "inserted", run))
        elif all(o == row for o, _ in old):
            out.append((row, "unchanged", max((l for _, l in old if l is not None), default=None)))
        else:
            out.append((row, "updated", run))
    out += [(row, "retained", last) for row, action, last in table if row[code] not in src_codes]
    return out


def test_replay_matches_sequential_merges(spark, scratch_dir, sf001):
    raw = read_table(spark, sf001, "site_rows")
    store = store_in(spark, scratch_dir)
    store.register("datos_limpios", table_path(sf001, "published_sites"))
    got = Counter(tuple(r) for r in load.replay_published_history(store, raw).collect())
    table = [(tuple(r), None, None) for r in read_table(spark, sf001, "published_sites").select(*CONTRACT_COLUMNS).collect()]
    for run in sorted(r[0] for r in raw.select("run_id").distinct().collect()):
        sites = cleaning.site_records(load.run_arrivals(raw, run)).select(*CONTRACT_COLUMNS).collect()
        table = _python_merge(table, [(tuple(r), run) for r in sites])
    assert got == Counter(row + (action, last) for row, action, last in table)


def test_half_written_manifest_is_not_read(spark, scratch_dir):
    store = store_in(spark, scratch_dir)
    store.commit(replace={"t": store.stage("t", spark.range(3))[0]})
    folder = store._manifest_dir().removeprefix("file:")
    with open(os.path.join(folder, "stopped.draft"), "w") as draft:
        draft.write('{"version": 2, "tab')
    assert store.read("t").count() == 3
    store.commit(replace={"t": store.stage("t", spark.range(4))[0]})
    assert store.manifest()["version"] == 2 and store.read("t").count() == 4
    with pytest.raises(StoreConflict):
        store._publish({"version": 2, "tables": {}})
    assert store.read("t").count() == 4


def test_commit_from_an_old_version_is_refused(spark, scratch_dir):
    store = store_in(spark, scratch_dir)
    store.commit(replace={"t": store.stage("t", spark.range(3))[0]})
    base = store.manifest()["version"]
    store.commit(replace={"t": store.stage("t", spark.range(5))[0]}, base=base)
    with pytest.raises(StoreConflict):
        store.commit(replace={"t": store.stage("t", spark.range(1))[0]}, base=base)
    assert store.read("t").count() == 5
