"""Deterministic, UUID-shaped identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_key(c) -> Column:
    """Lower-case hex MD5 of the key's decimal text, cut 8-4-4-4-12 with hyphens.

    Equal keys give equal ids on every run, unlike ``uuid()``.
    """
    c = F.col(c) if isinstance(c, str) else c
    h = F.md5(c.cast("string"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
