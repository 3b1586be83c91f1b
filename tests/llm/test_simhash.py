"""SimHash groups equal those of all pairs compared one by one."""

from __future__ import annotations

import random

import pytest
import xxhash

from aurum.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(300)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "one two", "É ß 😀 x"]
    for b in base:
        words = b.split()
        texts += [b, b.upper(), b]
        for _ in range(6):
            words[rng.randrange(300)] = "zz"
            texts.append(" ".join(words))
    df = spark.createDataFrame([(100 + i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicates(df).collect()
    prints = {100 + i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(prints)
    assert len(set(plain_groups(prints).values())) < len(set(prints.values()))


def test_links_join_every_close_pair(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    group = {v: v for v in signed.values()}
    for r in simhash.links(df).collect():
        a, b = group[r["src"]], group[r["dst"]]
        group = {k: a if g == b else g for k, g in group.items()}
    for x in values:
        for y in values:
            if (x ^ y).bit_count() <= 2:
                assert group[signed[x]] == group[signed[y]]


def test_odd_distance_and_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    with pytest.raises(ValueError):
        simhash.links(simhash.fingerprints(empty), 3)
