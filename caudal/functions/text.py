"""Text scrubbing as native regular-expression columns.

White space is Python's definition of ``str.isspace``: these 29 characters, written as
a regex class body that Java and RE2 read the same way. ``F.trim`` removes only
U+0020 and Java's ``\\s`` misses most of them, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000
WHITESPACE = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# The same characters as text.
WHITE_CHARACTERS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

UNICODE_ALNUM = r"\p{L}\p{M}\p{N}"
# Neither an ASCII letter or digit nor white space. Java finds characters up to U+00FF that are
# listed one by one in a table, but tries ranges in turn, which takes several times as long.
_KEPT = "".join(rf"\x{c:02X}" for c in range(0x100) if chr(c).isspace() or (c < 0x80 and chr(c).isalnum()))
SYMBOL_PATTERN = rf"[[^{_KEPT}]&&[^{WHITESPACE}]]+"
RUN_PATTERN = rf"[{WHITESPACE}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_text(col, null_token: str | None = "nan") -> Column:
    """Value as a string; null becomes ``null_token`` (kept null when it is None)."""
    text = _col(col).cast("string")
    return text if null_token is None else F.coalesce(text, F.lit(null_token))


def strip_whitespace(col) -> Column:
    """Remove white space from both ends; inner white space and null stay."""
    return F.btrim(_col(col), F.lit(WHITE_CHARACTERS))


def remove_symbols(col, keep_unicode: bool = False) -> Column:
    """Delete every character but letters, digits and white space.

    By default only ASCII letters and digits survive, so ``Nariño`` becomes ``Nario``;
    ``keep_unicode`` keeps letters, marks and digits of any script.
    """
    return F.regexp_replace(_col(col), f"[^{UNICODE_ALNUM}{WHITESPACE}]+" if keep_unicode else SYMBOL_PATTERN, "")


def collapse_whitespace(col) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(_col(col), RUN_PATTERN, " ")


def scrub_text(col, null_token: str | None = "nan", keep_unicode: bool = False) -> Column:
    """The registry's text rule: stringify, strip the ends, then delete symbols."""
    return remove_symbols(strip_whitespace(to_text(col, null_token)), keep_unicode)


def is_blank_text(col) -> Column:
    """True for an empty string or one made only of white space; null for null."""
    return F.regexp_like(_col(col), F.lit(rf"\A[{WHITESPACE}]*\z"))


def has_non_ascii(col) -> Column:
    return F.regexp_like(_col(col), F.lit(r"[^\x00-\x7F]"))
