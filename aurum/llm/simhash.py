"""SimHash near-duplicates: fingerprints within a few bits, found by meeting in the middle.

Two fingerprints within an even distance ``d`` have a common value within
``d/2`` bits of both.  So every distinct fingerprint emits all variants
within ``d/2`` bits, the variants are shuffled, and fingerprints that meet
there are linked.  One variant can only be reached from the few fingerprints
around it (65 at distance 2), so no group grows with the data, and exact
copies take part once.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.texts import annotate, stored
from aurum.operators.clusters import component_labels

#: Words per shingle and most differing bits of linked fingerprints.
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Hash seed of the shingles.
SEED = 42
#: Shingle hashes whose bits are counted at once.
_CHUNK = 1 << 16

_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z count as lower case.  A text with fewer words than a shingle is one
    shingle.  A bit is set when more than half of the shingle hashes set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
    if len(words) < width:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(_hash, shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(
    texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS
) -> DataFrame:
    """``id_col`` and the ``fingerprint`` of every text; a NULL text counts as empty."""
    return annotate(
        texts, text_col, lambda t: (fingerprint(t, width),), [("fingerprint", "bigint")], [id_col]
    )


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``src, dst``: links that connect all fingerprints within ``max_distance`` bits.

    Fingerprints that meet at a variant are linked to the smallest of them:
    with an even distance all that meet there are close enough, so this
    joins the same groups as every close pair would.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = [
        sum(1 << b for b in bits)
        for k in range(max_distance // 2 + 1)
        for bits in combinations(range(64), k)
    ]
    flips = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    ball = distinct.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    low = F.min("fingerprint").over(Window.partitionBy("variant"))
    met = ball.select("fingerprint", low.alias("low")).where("fingerprint != low")
    return (
        met.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("low"))) <= max_distance)
        .select(F.col("fingerprint").alias("src"), F.col("low").alias("dst"))
        .distinct()
    )


def near_duplicates(
    texts: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per text: ``id_col``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links.  Texts without
    words share fingerprint 0 and are linked like any other.  Repeated rows
    are returned as they come; a NULL id never names a component unless its
    component has no other.
    """
    marked = stored(fingerprints(texts, id_col, text_col, width), "fingerprints")
    distinct = stored(
        marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints"
    )
    labels = component_labels(links(distinct, max_distance))
    linked = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    roots = linked.where("root is not null").groupBy("root").agg(F.min("first_id").alias("root_id"))
    named = linked.join(roots, "root", "left").select(
        "fingerprint", F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("root_id")).alias("component_id")
    )
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
