"""The load audit log: one row per committed load with its times, counts and the
'; '-joined cleaning messages.

The log holds one row per load run, so it stays small at any data scale; the
history report orders it with a single unpartitioned window, which is fine for a
table of that size and would not be for a data table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators import quality
from caudal.spec import REGISTRY, SiteSpec

AUDIT_SCHEMA = (
    "id bigint, fecha_inicio timestamp_ntz, fecha_fin timestamp_ntz, fuente string, "
    "registros_leidos bigint, registros_insertados bigint, registros_rechazados bigint, errores string"
)
AUDIT_COLUMNS = [f.split()[0] for f in AUDIT_SCHEMA.split(", ")]


def _ntz(col: str) -> Column:
    return F.col(col).cast("timestamp_ntz")


def _wall_clock(value) -> Column:
    """A local date-time without zone, from a ``datetime`` or its ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def _seconds(span: Column) -> Column:
    """An interval of local time in seconds, whatever the session's time zone."""
    part = lambda field: F.extract(F.lit(field), span).cast("double")
    return part("DAY") * 86_400 + part("HOUR") * 3_600 + part("MINUTE") * 60 + part("SECOND")


def audit_history(log: DataFrame) -> DataFrame:
    """Per audit row: duration, clean rows (inserted minus read), ids skipped before it
    by rolled-back loads, whole days since the previous load and whether the date step
    succeeded."""
    order = Window.orderBy("id")
    start, end = _ntz("fecha_inicio"), _ntz("fecha_fin")
    prev_start = F.lag(start).over(order)
    return log.select(
        "id",
        start.alias("fecha_inicio"),
        _seconds(end - start).alias("duration_s"),
        "registros_leidos",
        (F.col("registros_insertados") - F.col("registros_leidos")).alias("clean_rows"),
        F.coalesce(F.col("id") - F.lag("id").over(order) - 1, F.lit(0)).cast("long").alias("gap_before"),
        F.floor(_seconds(start - prev_start) / 86_400).cast("int").alias("days_since_prev"),
        F.coalesce(F.col("errores").contains("date column standardized"), F.lit(False)).alias("date_ok"),
    )


def _figure(message: Column, label: str) -> Column:
    found = F.regexp_extract(message, label + r"(\d+)", 1)
    return F.when(found != "", found.cast("long"))


def audit_log_messages(log: DataFrame) -> DataFrame:
    """One row per audit row and '; '-separated message, with the figures it states."""
    msgs = log.select("id", F.posexplode(F.split("errores", "; ")).alias("pos", "message"))
    m = F.col("message")
    return msgs.select(
        "id",
        (F.col("pos") + 1).cast("int").alias("step"),
        "message",
        _figure(m, "null cells: ").alias("null_cells"),
        _figure(m, "blank rows dropped: ").alias("blank_rows"),
        _figure(m, "duplicates dropped: ").alias("duplicates"),
        F.when(m.startswith("date column "), F.when(m.startswith("date column standardized"), "standardized").otherwise("failed")).alias(
            "date_status"
        ),
    )


def next_id(log: DataFrame | None) -> Column:
    """The next identity value of the log: largest id + 1, or 1 for an empty log."""
    if log is None:
        return F.lit(1).cast("long")
    return F.coalesce(F.max("id") + 1, F.lit(1)).cast("long")


def audit_row(
    raw_run: DataFrame,
    log: DataFrame | None,
    fuente: str,
    started,
    finished,
    rejected: int = 0,
    spec: SiteSpec = REGISTRY,
) -> DataFrame:
    """The audit row of one run's load: figures of ``run_report`` and the messages of
    ``transformation_log`` for the rows of ``raw_run``, with the next log id."""
    counts = quality.run_counts(raw_run, spec)
    report = quality.run_report(raw_run, spec, counts=counts)
    text = quality.transformation_log(raw_run, spec, counts=counts).select("run_id", F.col("log_text").alias("errores"))
    ident = 1 if log is None else log.agg(next_id(log)).first()[0]
    return report.join(text.dropDuplicates(["run_id"]), "run_id").select(
        F.lit(ident).cast("long").alias("id"),
        _wall_clock(started).alias("fecha_inicio"),
        _wall_clock(finished).alias("fecha_fin"),
        F.lit(fuente).alias("fuente"),
        F.col("rows_read").alias("registros_leidos"),
        F.col("rows_inserted").alias("registros_insertados"),
        (F.col("rows_rejected") + F.lit(rejected)).cast("long").alias("registros_rechazados"),
        "errores",
    )
