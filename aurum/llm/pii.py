"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts scores.

Everything runs as Spark SQL expressions inside the scan's own stage; no
row leaves the JVM and nothing is shuffled.  Offsets count code points,
with exclusive ends, and matches of one kind never overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of text before and after a match in which context words count.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
#: Added to a match's score when a context word stands nearby.
CONTEXT_BONUS = 0.4
#: Optional kinds are reported from this score on.
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``always`` kinds are reported whenever their check passes; the others
    also need ``MIN_SCORE``, which weak patterns reach only with a context
    word.  ``hint`` is a cheap test that a text can hold a match at all.
    """

    name: str
    pattern: str
    hint: str
    check: str
    score: float
    context: str
    always: bool = False


# Possessive quantifiers and the look-behinds keep every pattern linear in
# the text's length; \G lets a match start right where the last one ended.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", "any", 0.9, r"mail|contact|write", True,
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]", "octets", 0.6, r"\bip\b|address|host|server", True,
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        "[0-9]", "luhn", 0.7, r"card|visa|credit|pay", True,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[+]", "phone", 0.7, r"tel|phone|call|mobile|fax", True,
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        "[0-9]", "mod97", 0.8, r"iban|account|bank",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]", "any", 0.5, r"ssn|social|security|tax",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+])(?<!\+[0-9]{1,3}[ .-]{0,2})\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]", "any", 0.3, r"tel|phone|call|mobile|fax",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9])[A-Za-z0-9]{32,128}+(?![A-Za-z0-9])",
        "[0-9]", "any", 0.2, r"token|secret|password|api.?key",
    ),
)

_SPAN = "array<struct<start:int,end:int,value:string,score:double>>"


def _digit_sum_ok(value: Column) -> Column:
    """Luhn: double every second digit from the right; the digit sum divides by ten."""
    digits = F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), ""))

    def weigh(d: Column, i: Column) -> Column:
        x = d.cast("int") * (i % 2 + 1)
        return F.when(x > 9, x - 9).otherwise(x)

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, x: a + x) % 10 == 0


def _mod97_ok(value: Column) -> Column:
    """ISO 7064: with the first four characters moved to the end, the number mod 97 is 1."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")

    def add(acc: Column, c: Column) -> Column:
        letter = c.rlike("[A-Z]")
        return F.when(letter, (acc * 100 + F.ascii(c) - 55) % 97).otherwise(
            (acc * 10 + F.ascii(c) - 48) % 97
        )

    return F.aggregate(moved, F.lit(0), add) == 1


def _valid(check: str, value: Column) -> Column:
    if check == "octets":
        octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{octet}(?:\.{octet}){{3}}$")
    if check == "luhn":
        return _digit_sum_ok(value)
    if check == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    if check == "mod97":
        return _mod97_ok(value)
    return F.lit(True)


def _located(kind: Kind, found: Column, pieces: Column) -> Column:
    """Matches with offsets, kept if their check passes and their score suffices.

    ``pieces`` is the text around the matches, so each offset is the sum
    of the lengths before it and the context is at hand.
    """
    n = F.size(found)
    around = F.zip_with(
        F.zip_with(found, F.slice(pieces, 1, n), lambda v, b: F.struct(v.alias("v"), b.alias("b"))),
        F.slice(pieces, 2, n),
        lambda x, a: F.struct(
            x["v"].alias("v"),
            F.length(x["b"]).alias("gap"),
            F.lower(
                F.concat_ws(" ", F.right(x["b"], F.lit(CONTEXT_BEFORE)), F.left(a, F.lit(CONTEXT_AFTER)))
            ).alias("near"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + F.length(x["v"])
        score = F.lit(kind.score) + F.when(x["near"].rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(
            begin.alias("start"), end.alias("end"), x["v"].alias("value"),
            F.least(score, F.lit(1.0)).alias("score"),
        )
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(around, start, step, lambda acc: acc["spans"])
    enough = F.lit(True) if kind.always else None
    return F.filter(
        spans,
        lambda s: _valid(kind.check, s["value"]) & (enough if kind.always else s["score"] >= MIN_SCORE),
    )


def find_personal_data(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and one array of spans per kind.

    Columns are ``id_col`` and a ``array<struct<start, end, value, score>>``
    named after each of ``KINDS``.  A NULL or empty text has empty arrays;
    repeated rows and NULL ids are returned as they come; other columns of
    the input are ignored.
    """
    base = texts.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    parts = []
    for k in KINDS:
        may = F.col("_text").rlike(k.hint)
        parts += [
            F.when(may, F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0)))
            .otherwise(F.array().cast("array<string>"))
            .alias(f"_found_{k.name}"),
            F.when(may, F.split("_text", k.pattern, -1))
            .otherwise(F.array(F.lit("")))
            .alias(f"_pieces_{k.name}"),
        ]
    cut = base.select(F.col(id_col), *parts)
    return cut.select(
        F.col(id_col),
        *[
            _located(k, F.col(f"_found_{k.name}"), F.col(f"_pieces_{k.name}")).alias(k.name)
            for k in KINDS
        ],
    )


def _named(kind: str) -> Column:
    return F.transform(
        F.col(kind),
        lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")),
    )


def personal_data_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of the always-reported kinds, a digest of their spans, and all spans as text."""
    base = [k.name for k in KINDS if k.always]
    return found.select(
        F.col(id_col),
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in base],
        F.sha2(F.array_join(F.concat(*map(_named, base)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*[_named(k.name) for k in KINDS]), ",").alias("spans"),
    )
