"""Registry cut-off dates: find ``Mar 5 2024 3:07PM`` inside free text and standardize it.

Parsing and formatting go through ``TIMESTAMP_NTZ`` so that no session time zone can
shift a wall-clock value (a daylight-saving gap would otherwise move 02:30 to 03:30).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.text import _col, collapse_whitespace

# Month abbreviation, day, year, 12-hour clock and an upper-case suffix, with single
# spaces between the parts once white space is collapsed.
DATETIME_TEXT_PATTERN = r"[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[APM]{2}"
# Spark datetime pattern of the extracted text; month names parse in any case.
DATETIME_TEXT_FORMAT = "MMM d yyyy h:mma"


def extract_datetime_text(col) -> Column:
    """First date-time shaped substring after collapsing white space, else null."""
    return F.regexp_substr(collapse_whitespace(_col(col)), F.lit(DATETIME_TEXT_PATTERN))


def parse_datetime(col, fmt: str = DATETIME_TEXT_FORMAT) -> Column:
    """Parse to ``TIMESTAMP_NTZ``; impossible dates, unknown months and null give null.

    ``try_to_timestamp`` decides validity without raising; the value itself comes
    from the zone-free ``to_timestamp_ntz``, evaluated only for valid texts.
    """
    text = _col(col)
    return F.when(
        F.try_to_timestamp(text, F.lit(fmt)).isNotNull(),
        F.to_timestamp_ntz(text, F.lit(fmt)),
    )


def format_datetime(col) -> Column:
    """Write a timestamp as ``YYYY-MM-DD HH:MM:SS``; null stays null.

    The text of a ``TIMESTAMP_NTZ`` is its wall-clock value whatever the session zone;
    the first 19 characters are the date and time to the second for years 0 to 9999.
    The value is referenced once, so an expensive argument is evaluated once.
    """
    return F.substring(_col(col).cast("timestamp_ntz").cast("string"), 1, 19)


def standardize_datetime(col) -> Column:
    """Extract, parse and format in one expression; text without a valid date gives null.

    The extracted text feeds both the validity check and the parse; on whole tables
    prefer ``with_standard_datetime``, which extracts it once per row.
    """
    return format_datetime(parse_datetime(extract_datetime_text(col)))


def with_standard_datetime(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` with column ``target`` set to the standardized date-time of ``source``.

    The extracted text is its own projection, which Spark keeps apart from the parse
    because the parse uses it twice; the regular expressions then run once per row.
    """
    text = "__cut_off_text"
    src = F.col("`" + source.replace("`", "``") + "`")
    return (
        df.withColumn(text, extract_datetime_text(src.cast("string")))
        .withColumn(target, format_datetime(parse_datetime(F.col(text))))
        .drop(text)
    )
