"""Small landed site rows built by the tests (all values are made up)."""

from __future__ import annotations

from caudal.spec import DATA_COLUMNS

SITE_SCHEMA = "run_id bigint, _seq bigint, " + ", ".join(f"{c} string" for c in DATA_COLUMNS)


def site_row(run_id: int, seq: int, **values) -> tuple:
    """One landed row; data columns not given are null."""
    unknown = set(values) - set(DATA_COLUMNS)
    assert not unknown, unknown
    return (run_id, seq, *[values.get(c) for c in DATA_COLUMNS])


def site_frame(spark, rows):
    return spark.createDataFrame(rows, SITE_SCHEMA)
