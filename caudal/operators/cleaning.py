"""Row and column cleaning of landed site rows.

The order of the steps matters and follows the registry's load: blank rows go first,
then duplicates by the *raw* site code, then text scrubbing, contact filling and the
cut-off date. Because deduplication sees the raw code, ``A-1`` and ``A1`` both
survive and both scrub to ``A1``: the clean code need not be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caudal.functions.dates import with_standard_datetime
from caudal.functions.text import scrub_text
from caudal.spec import REGISTRY, RUN_COLUMN, SEQ_COLUMN, SiteSpec


def q(name: str) -> str:
    """Backtick-quote a column name that came from a feed (it may hold dots)."""
    return "`" + name.replace("`", "``") + "`"


def arrivals(df: DataFrame, keys=(RUN_COLUMN, SEQ_COLUMN)) -> DataFrame:
    """One row per arrival: landed copies that share ``(run_id, _seq)`` are identical.

    ``row_number() == 1`` over the arrival key keeps one copy; Spark cuts every key to
    one row per map task before the shuffle, so an arrival landed many times over is
    exchanged once per task, and no sort-based aggregate over the text columns runs.
    """
    present = [k for k in keys if k in df.columns]
    if not present:
        return df
    w = Window.partitionBy(*[F.col(q(k)) for k in present]).orderBy(*[F.col(q(k)) for k in present])
    return df.withColumn("_arrival", F.row_number().over(w)).filter(F.col("_arrival") == 1).drop("_arrival")


def all_null(df: DataFrame, cols) -> "F.Column":
    """True when every listed column is null (empty strings are values)."""
    cols = list(cols)
    if not cols:
        return F.lit(True)
    return ~F.greatest(*[F.col(q(c)).isNotNull() for c in cols]) if len(cols) > 1 else F.col(q(cols[0])).isNull()


def drop_blank_rows(df: DataFrame, cols=None, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Drop rows whose data columns are all null; every other row stays unchanged."""
    cols = spec.data_columns(df.columns) if cols is None else list(cols)
    return df.na.drop(how="all", subset=cols) if cols else df


def dedup_keep_first(
    df: DataFrame,
    keys=None,
    order_col: str = SEQ_COLUMN,
    within=(RUN_COLUMN,),
    spec: SiteSpec = REGISTRY,
) -> DataFrame:
    """Keep the earliest row per key (nulls form one group), within each run.

    ``row_number() == 1`` lets Catalyst add a partial ``WindowGroupLimit`` before the
    shuffle, so a hot key (such as the null code) is cut to one row per map task
    before it is exchanged.
    """
    keys = [spec.key] if keys is None else list(keys)
    part = [c for c in within if c in df.columns] + keys
    w = Window.partitionBy(*[F.col(q(c)) for c in part]).orderBy(F.col(order_col))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def standardize_text(
    df: DataFrame,
    exclude=None,
    null_token: str | None = "nan",
    keep_unicode: bool = False,
    spec: SiteSpec = REGISTRY,
) -> DataFrame:
    """Scrub every string data column except contacts and the date column."""
    skip = set(spec.contacts) | ({spec.date} if spec.date else set()) if exclude is None else set(exclude)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = [c for c in spec.data_columns(df.columns) if c not in skip and isinstance(types[c], StringType)]
    return df.withColumns({c: scrub_text(F.col(q(c)), null_token, keep_unicode) for c in cols}) if cols else df


def fill_contact_nulls(df: DataFrame, cols=None, value: str = "0", spec: SiteSpec = REGISTRY) -> DataFrame:
    """Null contacts become the text ``value``; non-null contacts are left untouched."""
    cols = [c for c in (spec.contacts if cols is None else cols) if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(q(c)), F.lit(value)) for c in cols}) if cols else df


def standardize_datetime(df: DataFrame, col: str | None = None, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Rewrite the cut-off column as ``YYYY-MM-DD HH:MM:SS`` or null, if the column exists."""
    col = spec.date if col is None else col
    if not col or col not in df.columns:
        return df
    return with_standard_datetime(df, col, col)


def clean_columns(df: DataFrame, spec: SiteSpec = REGISTRY, keep_unicode: bool = False) -> DataFrame:
    """The column half of cleaning: text, contacts, then the date."""
    return (
        df.transform(standardize_text, keep_unicode=keep_unicode, spec=spec)
        .transform(fill_contact_nulls, spec=spec)
        .transform(standardize_datetime, spec=spec)
    )


def clean_sites(raw: DataFrame, spec: SiteSpec = REGISTRY, keep_unicode: bool = False) -> DataFrame:
    """Clean landed rows, each run on its own: blank rows, duplicates, text, contacts, date.

    One filter, one window exchange on ``(run_id, raw code)`` and one projection.
    """
    return (
        raw.transform(drop_blank_rows, spec=spec)
        .transform(dedup_keep_first, spec=spec)
        .transform(clean_columns, spec=spec, keep_unicode=keep_unicode)
    )


def clean_key(col, spec: SiteSpec = REGISTRY):
    return scrub_text(col)


def site_records(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """One clean row per run and *clean* site code: the non-blank row with the smallest ``_seq``.

    Equal to deduplicating ``clean_sites`` again by the clean code, but with a single
    window exchange: the smallest ``_seq`` among the rows kept per raw code of a clean
    code is the smallest ``_seq`` among all rows of that clean code.
    """
    keyed = drop_blank_rows(raw, spec=spec).withColumn("_clean_key", clean_key(F.col(q(spec.key))))
    first = dedup_keep_first(keyed, keys=["_clean_key"], spec=spec).drop("_clean_key")
    return clean_columns(first, spec=spec)
