"""Cleaning of names, identifiers and codes as column expressions.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(_col(c))


def empty_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != F.lit(""), c)


def name_key(c) -> Column:
    """Normalized name key: upper-case, keep A-Z, 0-9 and space, collapse spaces, trim.

    Accented letters, tabs and no-break spaces are deleted, so the key is
    plain ASCII; an empty key is NULL.
    """
    up = F.upper(_col(c))
    kept = F.regexp_replace(up, r"[^A-Z0-9 ]", "")
    collapsed = F.regexp_replace(kept, r" +", " ")
    return empty_to_null(F.trim(collapsed))


def clean_identifier(c) -> Column:
    """Security identifier or legal-entity id: upper-case, A-Z0-9 only, empty as NULL."""
    return empty_to_null(F.regexp_replace(F.upper(_col(c)), r"[^A-Z0-9]", ""))


def clean_code(c) -> Column:
    """Ticker or currency code: upper-case of the space-trimmed text."""
    return F.upper(F.trim(_col(c)))


def strict_iso_date(c) -> Column:
    """The text as a strict ``yyyy-MM-dd`` calendar date, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def is_blank(c) -> Column:
    """NULL, or empty after removing outer spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))
