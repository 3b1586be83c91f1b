"""Personal data: the standard kinds equal a plain search; others need their check or context."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from aurum.llm import pii

# Numbers and names here are made up for the tests.
TEXTS = [
    None,
    "",
    "a@b.c_d@e.f x@y",
    "1.2.3.4.5.6.7.8 999.1.1.1.2.3.4 0001.02.3.4",
    "+1 234 567 8901+49 123 456 789 +12",
    "É😀 4111-1111-1111-1111 a@b.co 4111 1111 1111 1112",
    "1" * 40_000,
    "a" * 40_000,
    "1 " * 3_000,
]


def digits(v: str) -> str:
    return re.sub("[^0-9]", "", v)


def luhn(v: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits(v)))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(v)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def plain(text: str) -> dict[str, list[tuple[int, int]]]:
    return {
        k: [m.span() for m in re.finditer(p, text) if ok(m.group())] for k, (p, ok) in PLAIN.items()
    }


def spans(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r for r in pii.find_personal_data(df).collect()}


def check(spark, texts):
    found = spans(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        for kind, want in plain(text or "").items():
            assert [(s["start"], s["end"]) for s in found[i][kind]] == want, (kind, (text or "")[:80])


def test_standard_kinds_equal_a_plain_search(spark):
    check(spark, TEXTS)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="a1.@-+ (5é\n", max_size=40), min_size=40, max_size=40))
def test_any_text_equals_a_plain_search(spark, texts):
    check(spark, texts)


def test_checksums_and_context(spark):
    found = spans(
        spark,
        [
            "pay GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765433",
            "tel 555-123-4567",
            "room 555-123-4567",
            'token = "' + "ab12" * 10 + '" then ' + "cd34" * 10 + " stands alone far away from that word",
        ],
    )
    assert [(s["start"], s["end"]) for s in found[0]["iban"]] == [(4, 31)]
    assert len(found[1]["local_phone"]) == 1 and not found[2]["local_phone"]
    assert found[3]["secret"][0]["value"] == "ab12" * 10


def test_runs_without_python_workers(spark):
    df = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = pii.personal_data_digest(pii.find_personal_data(df))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, email string")
    assert pii.personal_data_digest(pii.find_personal_data(df)).count() == 0
