"""Merging into the published table bucket by bucket, and catching up with runs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caudal import jobs
from caudal.operators import cleaning, sync
from caudal.plans import load, published
from caudal.sinks.store import StoreConflict, TableStore
from caudal.spec import CONTRACT_COLUMNS
from tests.compare import spark_rows
from tests.rows import site_frame, site_row

KEY = CONTRACT_COLUMNS.index("codigohabilitacionsede")


def site(code, name, run=1, seq=0):
    return site_row(run, seq, codigohabilitacionsede=code, nombresede=name)


def clean(spark, rows):
    return cleaning.clean_sites(site_frame(spark, rows)).select(*CONTRACT_COLUMNS)


def test_merge_writes_only_buckets_it_changes(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    stored = [site(f"c{i}", f"name{i}") for i in range(200)]
    table = clean(spark, stored).unionByName(clean(spark, [site("c7", "name7"), site("c9", "other")]))
    store.commit(replace={published.TABLE: store.stage(published.TABLE, table)[0]})

    first = spark_rows(published.merge_run_into_published(store, site_frame(spark, [site("c1", "name1"), site("new", "x")])))
    expected = sync.merge_into(table, clean(spark, [site("c1", "name1"), site("new", "x")]))
    assert first == spark_rows(expected)
    before = store.parts(published.TABLE)
    assert len(before) > 10

    changes = [site("c1", "name1"), site("c2", "renamed", seq=1), site("c7", "name7", seq=2)]  # equal, changed, repeated
    current = store.read(published.TABLE)
    expected = spark_rows(sync.merge_into(current, clean(spark, changes)))
    assert spark_rows(published.merge_run_into_published(store, site_frame(spark, changes))) == expected
    after = store.parts(published.TABLE)
    bucket = {r[0]: str(r[1]) for r in spark.createDataFrame([("c2",), ("c7",)], "c string").select(
        "c", published.bucket_of(F.col("c"), published.BUCKETS)).collect()}
    assert {b for b in after if after[b] != before.get(b)} == set(bucket.values())
    assert store.read(published.TABLE).count() == 202  # 200 codes and a new one, c9 still twice and c7 once

    published.merge_run_into_published(store, site_frame(spark, changes))
    assert store.parts(published.TABLE) == after


def test_first_merge_creates_the_table(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    got = published.merge_run_into_published(store, site_frame(spark, [site("a", "x"), site("a", "y", seq=1)]))
    assert [(r.codigohabilitacionsede, r.nombresede, r._action) for r in got.collect()] == [("a", "x", "inserted")]
    assert published.merge_run_into_published(store, site_frame(spark, [])).collect()[0]._action == "retained"


def test_merge_from_an_old_version_is_refused(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    base, merge = store.manifest()["version"], published.stage_merge(store, clean(spark, [site("a", "x")]))
    store.commit(replace={"other": store.stage("other", spark.range(1))[0]})
    with pytest.raises(StoreConflict):
        published.publish_merge(store, merge, base)
    assert store.read(published.TABLE) is None


def plain_catch_up(table, runs):
    """Counts per run of merging lists of clean rows into a list of rows, one after the other."""
    out = {}
    for run, source in runs:
        old = {}
        for row in table:
            old.setdefault(row[KEY], []).append(row)
        actions = Counter("inserted" if r[KEY] not in old else "unchanged" if set(old[r[KEY]]) == {r} else "updated" for r in source)
        codes = {r[KEY] for r in source}
        kept = [r for r in table if r[KEY] not in codes]
        table = source + kept
        out[run] = (actions["inserted"], actions["updated"], actions["unchanged"], len(kept))
    return out, table


def test_catch_up_job_loads_each_run_once(spark, sf001):
    first = spark_rows(jobs.catch_up_published_sites(spark, sf001))
    assert spark_rows(jobs.catch_up_published_sites(spark, sf001)) == first and len(first) == 6
