"""Removing a site's boilerplate: lines that a large share of its pages contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.llm.texts import stored

#: A line on more than this share of a site's pages is boilerplate...
MAX_SHARE = 0.02
#: ...if at least this many pages of the site have it, so small sites keep their text.
MIN_PAGES = 5


def _filled(lines: Column) -> Column:
    return F.filter(lines, lambda x: F.trim(x) != "")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    pages: DataFrame,
    site_col: str,
    text_col: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``site, lines``: per site, 64-bit keys of the lines above ``max_share`` of its distinct pages.

    Pages with the same lines count as one, so copies of a page do not make
    its own lines frequent, and a page counts once per line.  Counts are combined before the shuffle, so
    a site with most of the pages is no hot spot; a site's list holds at most
    (mean lines per page / ``max_share``) keys.  NULL is a site of its own.
    """
    lines = F.transform(_filled(F.split(F.col(text_col), "\n")), _key)
    rows = stored(
        pages.select(F.col(site_col).alias("site"), F.coalesce(lines, F.array().cast("array<bigint>")).alias("keys")).distinct(),
        "distinct-pages",
    )
    totals = rows.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    found = (
        rows.select("site", F.explode(F.array_distinct("keys")).alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pages)
    )
    return (
        found.alias("f")
        .join(totals.alias("t"), F.col("f.site").eqNullSafe(F.col("t.site")))
        .where(F.col("n") > F.col("pages") * F.lit(max_share))
        .groupBy(F.col("f.site").alias("site"))
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame,
    site_col: str,
    text_col: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """All rows with boilerplate lines cut from ``text_col``, and ``n_lines_dropped``.

    Other lines keep their text and order.  Every page loses all its
    boilerplate, however little is left.  NULL texts stay NULL.  An input
    column named ``n_lines_dropped`` is replaced.
    """
    known = stored(boilerplate_lines(pages, site_col, text_col, max_share, min_pages), "boilerplate")
    known = known.select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    before = F.split(F.col(text_col), "\n")
    joined = pages.join(known, F.col(site_col).eqNullSafe(F.col("_site")), "left")
    kept = F.when(
        F.col("_lines").isNotNull(),
        F.filter(before, lambda x: ~F.array_contains("_lines", _key(x))),
    )
    cut = joined.withColumn("_kept", kept)
    dropped = F.coalesce(F.size(before) - F.size("_kept"), F.lit(0)).cast("bigint")
    return cut.select(
        *[
            F.coalesce(F.array_join("_kept", "\n"), F.col(text_col)).alias(c) if c == text_col else F.col(f"`{c}`")
            for c in pages.columns
            if c != "n_lines_dropped"
        ],
        dropped.alias("n_lines_dropped"),
    )
