"""JSON values keep the text that stands in the body (all bodies are made up)."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from caudal.functions.json_text import values_as_text
from caudal.sources import feed
from tests.test_landing import FEED, pages

BODY = '[ {"a":1.10, "b" : 1e3,"c":{"x": 1.0, "y":[ 1 ,2]},"d":"t\\u00e9\\n 1.5","e":null,"f":true,"g":-0},{"a":12345678901234567890.10,"c":[ ]} , {} ]'


def test_values_as_written(spark):
    table = spark.createDataFrame(pages(1, [BODY, '[{"a":7,"d":"say \\"1.50\\" {"}]']), FEED)
    rows = feed.json_page_decode(table, 1).orderBy("_seq").collect()
    assert [tuple(r)[2:] for r in rows] == [
        ("1.10", "1e3", '{"x": 1.0, "y":[ 1 ,2]}', "té\n 1.5", None, "true", "-0"),
        ("12345678901234567890.10", None, "[ ]", None, None, None, None),
        (None,) * 7,
        ("7", None, None, 'say "1.50" {', None, None, None),
    ]


def test_only_one_whole_array_is_a_page(spark):
    whole = ['[1]', ' [{"a":"x]"}]\n', "[]"]
    other = ["[1] x]", '[{"a":1}] oops]', "[1]]", "[1],[2]", "[] []", "[1],0],[[2]", "[1,]", "{}", "null", "", "[", None]
    got = spark.createDataFrame([(b,) for b in whole + other], "body string").select(feed.element_count("body").isNotNull()).collect()
    assert [r[0] for r in got] == [True] * len(whole) + [False] * len(other)


VALUES = st.recursive(st.none() | st.booleans() | st.floats(allow_nan=False, allow_infinity=False) | st.integers() | st.text(),
                      lambda v: st.lists(v, max_size=3) | st.dictionaries(st.text(), v, max_size=3), max_leaves=8)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.dictionaries(st.text(), VALUES, max_size=4) | st.integers(), max_size=4), st.booleans())
def test_any_array(records, spaced):
    body = json.dumps(records, indent=1 if spaced else None)
    for one, other in zip(records, json.loads(values_as_text(body)), strict=True):
        if isinstance(one, dict):
            assert one.keys() == other.keys()
            assert all(other[k] == v if v is None or isinstance(v, str) else json.loads(other[k]) == v for k, v in one.items())
        else:
            assert one == other
