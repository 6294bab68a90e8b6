"""Column expressions. Every function takes and returns a ``Column`` and runs in the JVM."""

from caudal.functions.text import (
    WHITESPACE,
    collapse_whitespace,
    remove_symbols,
    strip_whitespace,
    to_text,
)
from caudal.functions.dates import (
    extract_datetime_text,
    format_datetime,
    parse_datetime,
    standardize_datetime,
)

__all__ = [
    "WHITESPACE",
    "collapse_whitespace",
    "remove_symbols",
    "strip_whitespace",
    "to_text",
    "extract_datetime_text",
    "format_datetime",
    "parse_datetime",
    "standardize_datetime",
]
