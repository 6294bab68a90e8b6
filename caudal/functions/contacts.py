"""Normalization rules for contact and identity fields, as native columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.text import WHITESPACE, _col, collapse_whitespace, is_blank_text, strip_whitespace


def email_status(col, stripped=None) -> Column:
    """'missing', 'multiple', 'invalid' or 'valid' for a raw email text.

    Valid means, after stripping the ends: exactly one '@', a non-empty local part,
    a domain with a '.' that has characters on both sides, and no inner white space.
    ``stripped``, when given, is a column already holding the stripped text, which
    spares re-running the strip in every branch.
    """
    raw = _col(col)
    s = strip_whitespace(raw) if stripped is None else _col(stripped)
    at_count = F.length(s) - F.length(F.replace(s, F.lit("@"), F.lit("")))
    local = F.substring_index(s, "@", 1)
    domain = F.substring_index(s, "@", -1)
    well_formed = (
        (at_count == 1)
        & (F.length(local) > 0)
        & F.regexp_like(domain, F.lit(r".+\..+"))
        & ~F.regexp_like(s, F.lit(f"[{WHITESPACE}]"))
    )
    return (
        F.when(raw.isNull() | is_blank_text(raw), F.lit("missing"))
        .when(F.regexp_like(s, F.lit("[;,]")), F.lit("multiple"))
        .when(well_formed, F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def normalized_email(col, stripped=None, status=None) -> Column:
    """Lower-case stripped address when the value is one valid email, else null.

    ``stripped`` and ``status`` may name columns already holding the stripped text and
    its ``email_status``."""
    s = strip_whitespace(_col(col)) if stripped is None else _col(stripped)
    st = email_status(col, s) if status is None else _col(status)
    return F.when(st == "valid", F.lower(s))


def _digits(col) -> Column:
    return F.regexp_replace(col, "[^0-9]", "")


def phone_extension(col) -> Column:
    """Digits after the first case-insensitive 'ext', or null without one."""
    c = _col(col)
    pos = F.instr(F.lower(c), "ext")
    tail = F.substring(c, pos + 3, F.lit(1 << 30))
    return F.when(pos > 0, F.nullif(_digits(tail), F.lit("")))


def phone_head_digits(col) -> Column:
    """Digits of a phone text before any case-insensitive 'ext'."""
    c = _col(col)
    pos = F.instr(F.lower(c), "ext")
    return _digits(F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).otherwise(c))


def dialable(digits) -> Column:
    """Phone digits without a leading 57 country code on a 12-digit number."""
    d = _col(digits)
    return F.when((F.length(d) == 12) & d.startswith("57"), F.substring(d, 3, 10)).otherwise(d)


def phone_number(col) -> Column:
    """Dialable digits before any extension, dropping a leading 57 country code.

    The digits are used three times; on whole tables project ``phone_head_digits``
    first and apply ``dialable`` to it, so the replacement runs once per value."""
    return dialable(phone_head_digits(col))


def normalized_identification(col) -> Column:
    """Digits before the first '-', without separators or leading zeros; null if none."""
    c = _col(col)
    head = F.substring_index(c, "-", 1)
    d = F.regexp_replace(_digits(head), "^0+", "")
    return F.nullif(d, F.lit(""))


def normalized_municipality_code(col) -> Column:
    """Five-digit municipality code from texts that lost a zero or gained '.0'."""
    s = F.regexp_replace(strip_whitespace(_col(col)), r"\.0\z", "")
    return F.when(F.regexp_like(s, F.lit(r"\A[0-9]{4,5}\z")), F.lpad(s, 5, "0"))


def normalized_place_name(col) -> Column:
    """Stripped, single-spaced, upper-case place name; accents stay."""
    return F.upper(collapse_whitespace(strip_whitespace(_col(col))))


def canonical_site_code(col, width: int = 12) -> Column:
    """Digits of a site code left-padded to ``width``; null when there is no digit."""
    d = _digits(_col(col))
    return F.when(F.length(d) > 0, F.when(F.length(d) < width, F.lpad(d, width, "0")).otherwise(d))
