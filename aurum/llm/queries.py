"""The corpus operators over one folder of stored tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm import (
    collocations,
    decontaminate,
    html_text,
    lines,
    lm_score,
    mixing,
    passages,
    pii,
    quality,
    simhash,
    top_search,
    url_filter,
)
from aurum.llm.texts import stored
from aurum.sources.tables import read_table


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the standard spans, and all spans."""
    return pii.personal_data_digest(pii.find_personal_data(read_table(spark, root, "documents")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the risk-controlled rules keep it."""
    docs = read_table(spark, root, "documents")
    measured = stored(quality.measure(docs, keep=["doc_id", "lang"]), "quality-measures")
    cutoffs = quality.fit_cutoffs(measured, read_table(spark, root, "labels"))
    return quality.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside benchmark passages and the test items they come from."""
    found = decontaminate.find_leaks(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"]
    )
    names = F.array_sort(F.col("leaked_items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.n_leaked().alias("n_hit"),
        F.size("leaked_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model trained on six sevenths of them."""
    return lm_score.score_texts(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages of 50 or more words that occur elsewhere too."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document gives to a mix of sources with target weights."""
    return mixing.plan_mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rule or by how it reads."""
    return url_filter.judge_urls(read_table(spark, root, "pages"))


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that a large share of their source's documents contain."""
    return lines.drop_boilerplate(read_table(spark, root, "documents"), "source")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return top_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"))
