"""Provider entities are the connected components of codes sharing an id or email."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from caudal.operators import entities
from caudal.sources.tables import read_table
from tests.rows import site_frame, site_row


def brute_force_components(pairs):
    """Union-find over (code, token) pairs; returns code -> (smallest code, size)."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_token = defaultdict(list)
    for code, token in pairs:
        parent.setdefault(code, code)
        if token is not None:
            by_token[token].append(code)
    for codes in by_token.values():
        for other in codes[1:]:
            union(codes[0], other)
    groups = defaultdict(list)
    for code in parent:
        groups[find(code)].append(code)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_chain_of_links_is_one_entity(spark):
    rows = [
        site_row(1, 0, codigoprestador="P3", tipoid="NI", numeroidentificacion="800.100-1", email_prestador="a@x.co"),
        site_row(1, 1, codigoprestador="P2", tipoid="ni", numeroidentificacion="0800100", email_prestador="b@x.co"),
        site_row(1, 2, codigoprestador=" P1 ", email_prestador=" B@X.CO"),
        site_row(1, 3, codigoprestador="P4", tipoid="CC", numeroidentificacion="800100"),  # other id type
        site_row(1, 4, codigoprestador="P5", email_prestador="not an email"),
        site_row(1, 5, codigoprestador="", email_prestador="a@x.co"),  # empty code is no node
        site_row(1, 6),  # blank row
        site_row(1, 7, codigoprestador="P6", email_prestador="a@x.co"),
        site_row(1, 7, codigoprestador="P6", email_prestador="a@x.co"),  # landed copy
    ]
    got = {r.codigoprestador: (r.entity_id, r.entity_size) for r in entities.provider_entities(site_frame(spark, rows)).collect()}
    assert got == {
        "P1": ("P1", 4), "P2": ("P1", 4), "P3": ("P1", 4), "P6": ("P1", 4),
        "P4": ("P4", 1), "P5": ("P5", 1),
    }


def test_newest_run_matches_union_find(spark, sf01):
    raw = read_table(spark, sf01, "site_rows")
    newest = raw.filter(F.col("run_id") == raw.agg(F.max("run_id")).first()[0])
    pairs = [(r.code, r.token) for r in entities.provider_tokens(newest).collect()]
    expected = brute_force_components(pairs)
    got = {r.codigoprestador: (r.entity_id, r.entity_size) for r in entities.provider_entities(newest).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_long_chain_of_links(spark):
    pairs = [(f"P{i:03}", f"email:{i + j}") for i in range(200) for j in (0, 1)] + [("Q", None), ("R", "email:x")]
    found = entities.entity_labels(spark.createDataFrame(pairs, "code string, token string")).collect()
    assert {r.code: r.label for r in found} == {code: found[0] for code, found in brute_force_components(pairs).items()}
