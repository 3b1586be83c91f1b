"""Filtering URLs: site rules first, then two character models where no rule applies.

The URLs that rules accept and reject train one variable-order Markov model
each (each context's estimate is smoothed with those of shorter ones).  Any other URL is judged by the difference of its log-likelihoods per
character; the limit is set so that few accepted URLs, held out from
training, would be lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.llm.contexts import code_strings, context_counts, frequent_contexts, interpolate

#: Characters of context, and contexts kept for both models together.
ORDER = 5
MAX_CONTEXTS = 60_000
#: Share of held-out accepted URLs that may fall below the limit.
MAX_LOST = 0.01


@dataclass(frozen=True)
class SiteRule:
    """``verdict`` for a host with all its subdomains, below a path."""

    site: str
    verdict: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.site.partition("/")[2]


RULES = (
    SiteRule("net/", "block"),
    SiteRule("example.net/en/", "allow"),
    SiteRule("example.com/de/", "block"),
    SiteRule("org/fr/", "allow"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[SiteRule] = RULES) -> Column:
    """The longest rule that fits, or NULL."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(r.site)
        )
        for r in sorted(rules, key=lambda r: -len(r.site))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_scores(
    urls: DataFrame, labelled: DataFrame, url_col: str = "url", order: int = ORDER, max_contexts: int = MAX_CONTEXTS
) -> DataFrame:
    """All columns of ``urls`` and ``url_score``: how much likelier accepted than rejected, per character.

    ``labelled`` has ``url`` and the boolean ``accepted``.  The score is
    positive for URLs that look more like accepted ones and 0 where either
    kind has no examples; a NULL URL is scored as an empty one.
    """
    strings = (
        labelled.where("url is not null and accepted is not null")
        .groupBy(F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("model"), F.col("url").cast("binary").alias("string"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    models = frequent_contexts(context_counts(strings, order), max_contexts)
    if len(models) < 2:
        return urls.withColumn("url_score", F.lit(0.0))
    both = [models["accepted"], models["rejected"]]
    scored = code_strings(urls, url_col, both, interpolate, "url_score", [c for c in urls.columns if c != "url_score"])
    length = F.coalesce(F.octet_length(url_col), F.lit(0)) + 1
    return scored.withColumn("url_score", (F.col("url_score")[0] - F.col("url_score")[1]) / length)


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Sequence[SiteRule] = RULES,
    max_lost: float = MAX_LOST,
) -> DataFrame:
    """``id_col, host, path, rule, verdict, url_score`` for every row.

    A rule's verdict stands.  Elsewhere a URL is blocked when its score lies
    below the ``max_lost`` quantile of the accepted URLs in the held-out
    fifth, or below 0 if that is lower.  A NULL URL, or one without ``://``,
    has an empty host and path; repeated rows are judged each.
    """
    host, path = url_host(url_col), url_path(url_col)
    verdicts = F.create_map(*[F.lit(x) for r in rules for x in (r.site, r.verdict)])
    split = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        host.alias("host"),
        path.alias("path"),
        matching_rule(host, path, rules).alias("rule"),
        F.coalesce(F.pmod(F.xxhash64(url_col), F.lit(5)) == 0, F.lit(False)).alias("held"),
    ).withColumn("by_rule", F.element_at(verdicts, F.col("rule")))
    known = split.where("rule is not null and not held").select("url", (F.col("by_rule") == "allow").alias("accepted"))
    scored = url_scores(split, known)
    held = scored.where("held and by_rule = 'allow'")
    limit = held.agg(F.percentile_approx("url_score", max_lost, 10_000)).first()[0]
    limit = min(0.0, limit if limit is not None else 0.0)
    return scored.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        F.coalesce("by_rule", F.when(F.col("url_score") < limit, "block").otherwise("allow")).alias("verdict"),
        "url_score",
    )
