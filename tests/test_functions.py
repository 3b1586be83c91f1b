"""Column functions and the Jaro-Winkler similarity."""

from __future__ import annotations

import random

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from aurum.functions.similarity import jaro_winkler

ASCII = st.text(alphabet="ABCDEFGHIJ 0123", min_size=0, max_size=14)


@given(ASCII, ASCII)
@settings(max_examples=300, deadline=None)
def test_jaro_winkler_bounds_and_identity(a, b):
    s = jaro_winkler(a, b)
    assert 0.0 <= s <= 1.0
    if a:
        assert jaro_winkler(a, a) == 1.0
    assert jaro_winkler(a, None) == 0.0


def test_jaro_winkler_agrees_with_duckdb_on_ascii():
    rng = random.Random(3)
    alphabet = "ABCDEFGH XYZ019"
    pairs = []
    for _ in range(3000):
        a = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 16)))
        b = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 16)))
        pairs.append((a, b))
    con = duckdb.connect()
    con.execute("CREATE TABLE p(a VARCHAR, b VARCHAR)")
    con.executemany("INSERT INTO p VALUES (?, ?)", pairs)
    want = con.execute("SELECT jaro_winkler_similarity(a, b) FROM p").fetchall()
    for (a, b), (w,) in zip(pairs, want):
        assert abs(jaro_winkler(a, b) - w) < 1e-12, (a, b)


def test_known_values():
    assert round(jaro_winkler("MARTHA", "MARHTA"), 4) == 0.9611
    assert round(jaro_winkler("DIXON", "DICKSONX"), 4) == 0.8133
    assert jaro_winkler("", "A") == 0.0


def test_name_key_and_identifiers(spark):
    from aurum.functions.text import clean_identifier, name_key, strict_iso_date

    # Made-up names with tabs, no-break spaces and accents, as feeds send them.
    rows = [("  Apple\tInc. ", "us-0378-33100-5", "2031-02-30"), ("Société Générale", "--", "2030-01-05"),
            (None, None, None), ("   ", " ab ", "20300105")]
    df = spark.createDataFrame(rows, "name string, isin string, d string")
    out = df.select(name_key("name").alias("k"), clean_identifier("isin").alias("i"),
                    strict_iso_date("d").alias("d")).collect()
    assert [r.k for r in out] == ["APPLEINC", "SOCITGNRALE", None, None]
    assert [r.i for r in out] == ["US0378331005", None, None, "AB"]
    assert [str(r.d) if r.d else None for r in out] == [None, "2030-01-05", None, None]


def test_standardize_twice_equals_once(spark, small):
    from aurum.operators.standardize import standardize
    from aurum.plans.queries import NOW
    from aurum.sources.tables import read_table

    feed = read_table(spark, small, "feed_records")
    once = standardize(feed, NOW)
    twice = standardize(once.drop("name_norm", "standardized_ts"), NOW)
    assert once.exceptAll(twice.select(*once.columns)).count() == 0
