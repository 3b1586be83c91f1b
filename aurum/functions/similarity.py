"""Jaro-Winkler string similarity as an Arrow-batched pandas UDF.

Spark has no built-in for it.  The UDF receives whole Arrow batches of
pairs, so Python runs one tight loop per batch rather than one call per
row.

Definition (Jaro 1989; Winkler 1990):

* NULL or empty on either side scores 0.
* Scanning ``a`` left to right, each character matches the first unused
  equal character of ``b`` within ``max(max(len a, len b) // 2 - 1, 0)``
  positions; ``m`` is the number of matches, and ``m = 0`` scores 0.
* ``t`` is the number of positions where the matched sequences differ,
  halved and rounded down.
* ``J = (m / len a + m / len b + (m - t) / m) / 3``.
* Only when ``J > 0.7``, add ``p * 0.1 * (1 - J)`` where ``p`` is the
  common prefix length, at most 4.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

PREFIX_SCALE = 0.1
MAX_PREFIX = 4
BOOST_THRESHOLD = 0.7

# Python workers need not have this package installed: the UDF and the
# functions it calls travel to them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def jaro_winkler(a: str | None, b: str | None) -> float:
    """Jaro-Winkler similarity of two strings, in [0, 1]."""
    if not a or not b:
        return 0.0
    if a == b:
        return 1.0
    la, lb = len(a), len(b)
    window = max(max(la, lb) // 2 - 1, 0)
    used = [False] * lb
    matched_a = []
    for i, ch in enumerate(a):
        lo = i - window if i > window else 0
        hi = i + window + 1
        if hi > lb:
            hi = lb
        for j in range(lo, hi):
            if not used[j] and b[j] == ch:
                used[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(lb) if used[j]]
    t = sum(1 for x, y in zip(matched_a, matched_b) if x != y) // 2
    jaro = (m / la + m / lb + (m - t) / m) / 3.0
    if jaro > BOOST_THRESHOLD:
        p = 0
        for x, y in zip(a[:MAX_PREFIX], b[:MAX_PREFIX]):
            if x != y:
                break
            p += 1
        jaro += p * PREFIX_SCALE * (1.0 - jaro)
    return jaro


def _jaro_winkler_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    left = a.where(a.notna(), None).tolist()
    right = b.where(b.notna(), None).tolist()
    return pd.Series([jaro_winkler(x, y) for x, y in zip(left, right)], dtype="float64")


# Marked non-deterministic only so that the optimizer evaluates it once when
# a query both filters on the score and returns it; the function is pure.
_jaro_winkler_udf = pandas_udf(_jaro_winkler_batch, T.DoubleType()).asNondeterministic()


def jaro_winkler_col(a, b) -> Column:
    """Jaro-Winkler of two string columns; 0.0 when either is NULL or empty.

    Identical strings are scored 1.0 on the JVM, without a Python round trip.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return (
        F.when(a.isNull() | b.isNull() | (a == "") | (b == ""), F.lit(0.0))
        .when(a == b, F.lit(1.0))
        .otherwise(_jaro_winkler_udf(a, b))
    )
