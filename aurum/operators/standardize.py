"""Bronze to silver: trimmed names, a normalized name key, cleaned codes and dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.text import (
    clean_code,
    clean_identifier,
    name_key,
    strict_iso_date,
    trim_spaces,
)
from aurum.schemas import SILVER_COLUMNS


def standardize(bronze: DataFrame, now: _dt.datetime) -> DataFrame:
    """One silver row per bronze row, repeats kept.

    ``name`` is space-trimmed and ``name_norm`` is its A-Z/0-9 key;
    ``isin``, ``cusip`` and ``sedol`` keep only A-Z0-9 (empty is NULL);
    ``ticker`` and ``currency`` are trimmed and upper-cased;
    ``maturity_date`` is a strict ``yyyy-MM-dd`` date or NULL.  Other
    columns pass through.  Standardizing twice equals standardizing once.
    """
    out = bronze.withColumns(
        {
            "name": trim_spaces("name"),
            "name_norm": name_key("name"),
            "isin": clean_identifier("isin"),
            "cusip": clean_identifier("cusip"),
            "sedol": clean_identifier("sedol"),
            "ticker": clean_code("ticker"),
            "currency": clean_code("currency"),
            "maturity_date": strict_iso_date(F.col("maturity_date").cast("string")),
            "standardized_ts": F.lit(now).cast("timestamp"),
        }
    )
    head = [c for c in SILVER_COLUMNS if c in out.columns]
    rest = [c for c in out.columns if c not in SILVER_COLUMNS]
    return out.select(*head, *rest)
