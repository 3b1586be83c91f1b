"""From raw documents to a training mix, stage by stage.

Each stage takes all documents that its predecessor kept and returns a
table with the same columns.  The result of a stage is written as Parquet
before the next one reads it, so a lost executor never costs more than the
current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm import decontaminate, lines, mixing, quality, simhash
from aurum.llm.texts import stored
from aurum.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """Documents whose texts were edited, with the length of the new text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the risk-controlled quality rules reject."""
    cutoffs = quality.fit_cutoffs(
        quality.measure(docs, keep=["doc_id", "lang"]), read_table(spark, sf_dir, "labels")
    )
    return quality.keep_good(docs, cutoffs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that a large share of a source's documents contain."""
    return _recounted(lines.drop_boilerplate(docs, "source").select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows without an id stay."""
    extra = simhash.near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_extra"))
    return docs.join(stored(extra, "extra-copies"), F.col("doc_id") == F.col("_extra"), "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that mostly consist of them."""
    return _recounted(decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut sources to their target weights."""
    return _recounted(mixing.mix_documents(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
