"""Phrases whose words occur together far more often than by chance, per language.

Phrases are counted over a suffix tree of words, cut off at the longest
phrase and built in parts.  Every place in a text starts one suffix.
Suffixes are grouped by their first words so that no group exceeds a budget:
a group gets suffixes by hash of their first two words, and where these are
all very frequent, by more of them.  Each group's part of the tree is built
on its own: distinct suffixes are its leaves, and a phrase's count is the
total of the leaves below it.

Words are numbered by a hash; a clash between any two words of the corpus is
detected, and counting starts over with another seed.  While suffixes travel
to their groups, common words have short numbers instead.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.texts import small_batches, stored

#: Words of the longest phrase.
LONGEST = 5
#: A phrase counts if it occurs this often.
MIN_COUNT = 100
#: Phrases reported per language.
TOP = 2_000
#: Language of texts without one.
NO_LANGUAGE = "und"

#: Suffixes that a group holds on average; a word that starts more than a quarter of that is "very frequent".
GROUP_SIZE = 1_000_000
#: A word is "common" above this share of all frequent words' occurrences, so no more than 2^20 words are.
COMMON_SHARE = 2.0**-20
#: Bits of the filter that tells tasks which words may be frequent.
FILTER_BITS = 27
#: Distinct words, or ids, that a task holds before it passes them on.
MAX_WORDS, MAX_IDS = 300_000, 1 << 20
#: Bytes of a text that are split into words at a time.
CHUNK = 1 << 20

_LOWER = {i: i + 32 for i in range(65, 91)}
_ENDS = dict.fromkeys(b".,;:!?\n\v\f\r", ord("."))
#: Lower-cases A-Z, makes every end of a piece a full stop and every blank a space.
_PLAIN = bytes((_LOWER | _ENDS | {9: 32}).get(i, i) for i in range(256))


def pieces(text: bytes):
    """The text's words, with ``.`` between pieces, in lists of bounded size."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + CHUNK) if start + CHUNK < len(text) else -1
        end = end if end >= 0 else len(text)
        yield text[start:end].translate(_PLAIN).replace(b".", b" . ").split()
        start = end


def word_id(language: str, word: bytes, seed: int) -> int:
    """An even number from 2^63 to 2^64 for a word of a language."""
    return xxhash.xxh64_intdigest(language.encode() + b"\0" + word, seed) & ~1 | 1 << 63


def _packed(rows: np.ndarray) -> bytes:
    """Compressed numbers; same places of all numbers lie together, as most bytes are zero."""
    planes = np.ascontiguousarray(rows.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1))
    return rows.shape[1].to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:4], "little")
    size = (LONGEST + 1) * n * 8
    planes = np.frombuffer(pa.decompress(packed[4:], size, "zstd"), np.uint8).reshape(LONGEST + 1, 8, n)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64).reshape(LONGEST + 1, n)


def _signed(number: int) -> int:
    return number - 2**64 if number >= 2**63 else number


def _word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """``id, lang, word, n`` of every word; ``clash`` is true where words share an id."""

    def run(batches):
        counts: dict[str, Counter] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen = counts.setdefault(language, Counter())
                for words in pieces(text.as_py()):
                    seen.update(words)
                if len(seen) > MAX_WORDS:
                    yield counted({language: counts.pop(language)})
            if len(counts) > 1_000 or sum(map(len, counts.values())) > 2 * MAX_WORDS:
                yield counted(counts)
                counts = {}
        yield counted(counts)

    def counted(counts: dict[str, Counter]) -> pa.RecordBatch:
        rows = [(lang, w, n) for lang, seen in counts.items() for w, n in seen.items() if w != b"."]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([_signed(word_id(lang, w, seed)) for lang, w, _ in rows], pa.int64()),
                pa.array([lang for lang, _, _ in rows], pa.string()),
                pa.array([w for _, w, _ in rows], pa.binary()).cast(pa.string()),
                pa.array([n for _, _, n in rows], pa.int64()),
            ],
            ["id", "lang", "word", "n"],
        )

    word = F.struct("lang", "word")
    return (
        texts.mapInArrow(run, "id bigint, lang string, word string, n bigint")
        .groupBy("id")
        .agg(F.min(word).alias("word"), F.max(word).alias("other"), F.sum("n").alias("n"))
        .select("id", "word.lang", "word.word", "n", (F.col("word") != F.col("other")).alias("clash"))
    )


def _filter(frequent: DataFrame) -> bytes:
    """A bitmap with the bit set that the leading digits of each frequent word's id name."""
    slot = F.shiftrightunsigned("id", 63 - FILTER_BITS).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = frequent.groupBy(F.shiftright(slot, 15).alias("page")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits")
    )
    bits = bytearray(1 << (FILTER_BITS - 3))
    for row in rows.collect():
        bits[row["page"] << 12 : (row["page"] + 1) << 12] = row["bits"]
    return bytes(bits)


def _common_words(frequent: DataFrame, total: int) -> tuple[np.ndarray, int]:
    """Ids of the common words, most frequent first, and how many of them are very frequent."""
    rows = frequent.where(F.col("n") > total * COMMON_SHARE).select("id", "n").toArrow()
    ids, counts = rows["id"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    return ids[np.lexsort((ids, -counts))], int((counts > GROUP_SIZE // 4).sum())


def _suffixes(texts: DataFrame, frequent: DataFrame, total: int, seed: int, common: np.ndarray, n_heavy: int) -> DataFrame:
    """``part, suffixes``: packed distinct suffixes of frequent words with their counts, by group."""
    groups = max(1, math.ceil(total / GROUP_SIZE))
    order = np.argsort(common)
    known = texts.sparkSession.sparkContext.broadcast((_filter(frequent), common[order], order))

    def run(batches):
        bits, common, rank = known.value

        class Ids(dict):
            """Word to number: 0 for a piece's end or a rare word, small for a common one, odd for a very frequent one."""

            def __init__(self, language: str):
                self.language = language
                self[b"."] = 0

            def __missing__(self, word: bytes) -> int:
                number = word_id(self.language, word, seed)
                slot = number >> (63 - FILTER_BITS) & (1 << FILTER_BITS) - 1
                if bits[slot >> 3] >> (slot & 7) & 1:
                    at = int(np.searchsorted(common, np.uint64(number)))
                    if at < len(common) and common[at] == number:
                        number = 2 * int(rank[at]) + 2 | (int(rank[at]) < n_heavy)
                else:
                    number = 0
                self[word] = number
                return number

        ids: dict[str, Ids] = {}
        line = array("Q")
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                known_ids = ids.get(language) or ids.setdefault(language, Ids(language))
                for words in pieces(text.as_py()):
                    line.extend(map(known_ids.__getitem__, words))
                    if len(line) > MAX_IDS:
                        yield from packed(np.frombuffer(line, np.uint64))
                        line = line[1 - LONGEST :]
                line.append(0)
            if sum(map(len, ids.values())) > MAX_WORDS:
                ids = {}
        line.extend([0] * (LONGEST - 1))
        yield from packed(np.frombuffer(line, np.uint64))

    def packed(line: np.ndarray):
        """Suffixes that start at all but the last few ids of ``line``."""
        n = len(line) - LONGEST + 1
        starts = np.flatnonzero((line[:n] != 0) & (line[1 : n + 1] != 0)) if n > 0 else np.empty(0, np.int64)
        if not len(starts):
            return
        words = np.stack([line[starts + i] for i in range(LONGEST)])
        key = np.zeros(len(starts), np.uint64)
        for i in range(LONGEST):
            if i > 1:
                words[i] *= words[i - 1] != 0
            key = (key ^ words[i]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        words = words[:, np.argsort(key)]
        new = np.flatnonzero(np.concatenate([[True], (words[:, 1:] != words[:, :-1]).any(axis=0)]))
        counts = np.diff(np.append(new, words.shape[1])).astype(np.uint64)
        rows = np.vstack([words[:, new], counts])
        part = group(rows)
        rows = rows[:, np.argsort(part, kind="stable")]
        part = np.sort(part)
        borders = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part[borders[:-1]].astype(np.int64)),
                pa.array([_packed(np.ascontiguousarray(rows[:, a:b])) for a, b in zip(borders, borders[1:])], pa.binary()),
            ],
            ["part", "suffixes"],
        )

    def group(words: np.ndarray) -> np.ndarray:
        """Group by the first two words, and by each further one as long as all before it are very frequent."""
        key = words[0] * np.uint64(0xC2B2AE3D27D4EB4F) ^ words[1]
        frequent_so_far = (words[0] & words[1] & np.uint64(1)).astype(bool)
        for i in range(2, LONGEST):
            key = np.where(frequent_so_far, key * np.uint64(0xC2B2AE3D27D4EB4F) ^ words[i], key)
            frequent_so_far &= (words[i] & np.uint64(1)).astype(bool)
        key = (key ^ key >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        return (key >> np.uint64(32)) % np.uint64(groups)

    return texts.mapInArrow(run, "part bigint, suffixes binary")


def _subtree(min_count: int, common):
    """The function that builds one group's part of the tree and returns its phrases; ``common`` is broadcast."""

    def build(table: pa.Table) -> pa.Table:
        parts = [_unpacked(x.as_py()) for x in table.column("suffixes")]
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.lexsort(rows[LONGEST - 1 :: -1])]
        words, totals = rows[:LONGEST], rows[LONGEST]
        keys, counts = [], []
        for depth in range(LONGEST, 1, -1):
            # The nodes of this depth: runs of leaves with the same first words.
            differs = (words[:depth, 1:] != words[:depth, :-1]).any(axis=0)
            first = np.flatnonzero(np.concatenate([[True], differs]))
            totals, words = np.add.reduceat(totals, first), words[:, first]
            # Phrases of very frequent words only are spread over groups, so their counts are not final.
            spread = np.bitwise_and.reduce(words[:depth], axis=0) & np.uint64(1) == 1
            found = np.flatnonzero((words[depth - 1] != 0) & ((totals >= min_count) | spread))
            numbers = words[:depth, found]
            small = numbers < np.uint64(1 << 63)
            numbers[small] = common.value[(numbers[small] - np.uint64(2)) // np.uint64(2)]
            phrases = np.ascontiguousarray(numbers.T.astype(">u8"))
            keys += [p.tobytes() for p in phrases]
            counts.append(totals[found])
        return pa.table(
            {"phrase": pa.array(keys, pa.binary()), "n": pa.array(np.concatenate(counts).astype(np.int64))}
        )

    return build


def _first_words(phrase: str, n: int | Column) -> Column:
    return F.substring(phrase, F.lit(1), F.lit(8) * n)


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase's occurrences, ``n`` all words of the language.
    Cutting the phrase in two gives the counts ``l`` and ``r`` of its parts
    and the score ``1000 * a * n / (l * r)``, rounded down; the cut with the
    lowest score counts, the first of several.  A phrase that a longer one
    always contains is left out.  Order: score, then ``a``, both falling,
    then the phrase.

    Words are lower-cased (A-Z) and end at blanks; phrases end at ``.,;:!?``
    and line ends.  A NULL text is empty, a NULL language is ``und``.
    Repeated rows count repeatedly.  No words, no rows.
    """
    small_batches(docs.sparkSession)
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    seed, clashes = 0, True
    while clashes:
        seed += 1
        words = stored(_word_counts(texts, seed), "words")
        clashes = not words.where("clash").isEmpty()
    frequent = words.where(F.col("n") >= min_count).select("id", "lang", "word", "n")
    total = frequent.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))

    common, n_heavy = _common_words(frequent, total)
    phrases = stored(
        _suffixes(texts, frequent, total, seed, common, n_heavy)
        .groupBy("part")
        .applyInArrow(_subtree(min_count, docs.sparkSession.sparkContext.broadcast(common)), "phrase binary, n bigint")
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count),
        "phrases",
    )
    length = (F.length("phrase") / 8).cast("int")
    # The longer of two phrases contains the shorter one at its start or its end, or a third lies between them.
    longer = phrases.where(length > 2).select(
        F.explode(F.array(_first_words("phrase", length - 1), F.expr("substring(phrase, 9)"))).alias("part"), "n"
    )
    covered = longer.groupBy("part").agg(F.max("n").alias("covered"))
    kept = phrases.join(covered, F.col("phrase") == F.col("part"), "left").where("covered IS NULL OR covered < n")

    word_key = F.to_binary(F.lpad(F.hex("id"), 16, "0"), F.lit("hex"))
    known = phrases.unionByName(frequent.select(word_key.alias("phrase"), "n"))
    score = "CAST(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(15,0)) * CAST(words AS DECIMAL(17,0)) AS DECIMAL(38,0))"
    divisor = "CAST(CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)) AS DECIMAL(38,0))"
    first_id = frequent.select(word_key.alias("first"), "lang")
    scored = (
        kept.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
        .withColumns({"left": _first_words("phrase", F.col("cut")), "right": F.expr("substring(phrase, 8 * cut + 1)")})
        .join(known.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
        .join(known.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
        .join(first_id, _first_words("phrase", F.lit(1)) == F.col("first"))
        .join(sizes, "lang")
        .groupBy("lang", "phrase", "a", F.col("words").alias("n"))
        .agg(F.min(F.struct(F.expr(f"{score} DIV {divisor}").alias("score"), "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "n", "best.score", "best.l", "best.r")
    )
    # Only phrases that can be reported get their words back, which also settle ties.
    leading = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = stored(scored.withColumn("place", F.rank().over(leading)).where(F.col("place") <= top), "best-phrases")
    spelled = (
        best.select("phrase", F.explode(F.sequence(F.lit(1), length)).alias("at"))
        .withColumn("key", F.expr("substring(phrase, 8 * at - 7, 8)"))
        .join(frequent.select(word_key.alias("key"), "word"), "key")
        .groupBy("phrase")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("text"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.join(spelled, "phrase")
        .select("lang", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
        .withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
