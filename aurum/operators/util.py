"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lookup tables up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a lookup table only after checking its row count.

    Policy and reference tables are small, but some (the legal-entity
    crosswalk, for one) grow with the data; past the bound the join
    falls back to a shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
