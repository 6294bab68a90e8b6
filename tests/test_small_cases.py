"""Single cases with results written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from caudal.functions import text
from caudal.operators import audit, quality
from caudal.sources import feed
from tests.rows import site_frame, site_row


def test_bodies_with_text_after_the_array_are_not_accepted(spark):
    bodies = ['[{"a":1}]', ' [{"a":1},{"a":2}] \n', "[]", '[{"a":1}] oops', '[{"a":1}', "{}", "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").select("i", feed.element_count("body").alias("n"))
    assert [r["n"] for r in rows.orderBy("i").collect()] == [1, 2, 0, None, None, None, None, None]


def test_blank_run_has_zero_duplicates(spark):
    raw = site_frame(spark, [site_row(1, 1), site_row(1, 2), site_row(2, 1, codigohabilitacionsede="A"),
                             site_row(2, 2, codigohabilitacionsede="A"), site_row(2, 3), site_row(2, 4, ese="SI")])
    rows = quality.count_duplicates(raw).orderBy("run_id").collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, 0, 0), (2, 3, 2, 1, 1)]


def test_durations_ignore_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = spark.createDataFrame([(1, "2024-03-10 01:30:00", "2024-03-10 03:30:00.5", "u", 1, 2, 0, "")],
                                    "id long, a string, b string, fuente string, registros_leidos long, "
                                    "registros_insertados long, registros_rechazados long, errores string")
        log = log.withColumns({"fecha_inicio": F.col("a").cast("timestamp_ntz"), "fecha_fin": F.col("b").cast("timestamp_ntz")})
        row = audit.audit_history(log).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["duration_s"] == 7200.5 and row["fecha_inicio"] == dt.datetime(2024, 3, 10, 1, 30)


def test_scrubbing_treats_every_character_as_python_does(spark):
    chars = [chr(c) for c in range(1, 0x11000) if not 0xD800 <= c < 0xE000]
    kept = lambda c: c.isspace() or (c.isascii() and c.isalnum())
    rows = spark.createDataFrame([(f"{c}a {c}b{c}",) for c in chars], "v string").select(
        text.strip_whitespace("v").alias("stripped"), text.scrub_text("v").alias("scrubbed"))
    stripped = [f"{c}a {c}b{c}".strip() for c in chars]
    assert [tuple(r) for r in rows.collect()] == [(s, "".join(filter(kept, s))) for s in stripped]
