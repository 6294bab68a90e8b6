"""What crosses the network in jobs whose rows are far wider than their results."""

from __future__ import annotations

import re

from caudal.operators import matching, providers
from caudal.plans import landing
from caudal.sources import feed as feed_src
from caudal.spec import DATA_COLUMNS


def made_up_feed(spark):
    """Run 1 decodes, run 2 holds an element that is no object, run 3 has no records."""
    pages = [(1, 1, 0, '[{"b": 1, "a": null}, {"c": "x"}]'), (2, 2, 0, '[{"a": 1}, 7]'), (3, 3, 0, "[]")]
    feed = spark.createDataFrame(
        [(i, run, offset, 2, 1, "2024-01-01", 200, body) for i, run, offset, body in pages],
        "fetch_id long, run_id long, page_offset long, page_limit long, attempt int, requested_at string, http_status int, body string")
    return feed, spark.createDataFrame([("a", 1), ("d", 2)], "column_name string, position int")


def test_runs_are_checked_before_landing_without_exchanging_bodies(spark, monkeypatch):
    feed, _ = made_up_feed(spark)
    pages = feed_src.counted_pages(feed)
    monkeypatch.setattr(feed_src, "used_bodies", None)  # joins bodies with their pages
    checks = {r.run_id: r for r in landing.run_checks(pages, feed, ["a", "d"]).collect()}
    assert {run: (r.pages, r.rows, r.not_object, r.missing) for run, r in checks.items()} == {
        1: (1, 2, None, ["d"]), 2: (1, 2, 1, ["d"])}


def test_facility_names_are_exchanged_without_their_parts(spark):
    listed = spark.createDataFrame(
        [("AAAA", "05001"), ("CLINICA DEL NORTE SEDE A", "05001"), ("HOSPITAL", "05001"), ("HOSPITAL", None)],
        "facility_name string, municipality_code string")
    known = spark.createDataFrame(
        [("AAAAA", "05001", "1"), ("AAA", "05001", "2"), ("CLINICA DEL NORTE SEDE B", "05001", "3"), ("HOSPITAL", "05002", "4")],
        "facility_name string, municipality_code string, site_code string")
    found = matching.match_facilities(listed, known)
    shared, parts = 21, 22
    assert {tuple(r[:4]) + (tuple(r[4]),) for r in found.collect()} == {
        ("AAAA", "05001", "ambiguous", 1.0, ("1", "2")),
        ("CLINICA DEL NORTE SEDE A", "05001", "matched", shared / (2 * parts - shared), ("3",)),
        ("HOSPITAL", "05001", "unmatched", None, ()), ("HOSPITAL", None, "unmatched", None, ())}
    assert "any_value" not in found._jdf.queryExecution().toString()


def test_provider_cells_are_counted_in_partitions_of_bounded_size(spark):
    # made-up sites of one provider that differ in its name only
    site = lambda seq, name: (1, seq, *[{"codigohabilitacionsede": str(seq), "codigoprestador": "9", "nombreprestador": name}.get(c, "x") for c in DATA_COLUMNS])
    raw = spark.createDataFrame([site(1, "B"), site(2, "A"), site(3, "A"), site(4, "B")],
                                "run_id long, _seq long, " + ", ".join(f"`{c}` string" for c in DATA_COLUMNS))
    found = providers.provider_directory(raw)
    row = found.first()
    assert (row.nombreprestador, row.sites, row.conflicting_columns) == ("B", 4, ["nombreprestador"])
    assert "RebalancePartitions" in found._jdf.queryExecution().toString()


def test_tasks_that_count_provider_cells_grow_with_the_rows(spark, monkeypatch):
    # made-up sites of two providers
    site = lambda seq: (1, seq, *[{"codigohabilitacionsede": str(seq), "codigoprestador": str(seq % 2)}.get(c, "x") for c in DATA_COLUMNS])
    raw = spark.createDataFrame([site(i) for i in range(40)], "run_id long, _seq long, " + ", ".join(f"`{c}` string" for c in DATA_COLUMNS))
    monkeypatch.setattr(providers, "ROWS_PER_TASK", 2)
    found = providers.provider_directory(raw)
    assert {(r.codigoprestador, r.nombreprestador, r.sites, *r.conflicting_columns) for r in found.collect()} == {("0", "x", 20), ("1", "x", 20)}
    exchanges = re.findall(r"hashpartitioning\(run_id#\d+L?, codigoprestador#\d+(?:, share#\d+)?, (\d+)\)", found._jdf.queryExecution().executedPlan().toString())
    assert "21" in exchanges and set(exchanges) == {"21"}
