"""From raw documents to a training mix.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir), works on all documents its
predecessor kept and returns those that go on; ``run`` writes every step's result as Parquet in the
session's checkpoint folder and reads it back for the next step, so a lost executor or a failed step
never repeats earlier ones.

* quality: documents that the quality classifier rejects go.
* exact_copies: of equal texts, the one with the smallest id stays.
* near_copies: of each group of near copies, the one with the smallest id stays.
* benchmark: documents holding passages of benchmark items go.
* mix: documents are repeated or left out until every source has its target number of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarepoint.llm import decontaminate, exact_dedup, mixing, quality, simhash
from rarepoint.plans.tables import load
from rarepoint.workdir import fresh_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs, load(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, load(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.take_copies(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder and return the last one's result."""
    docs = load(spark, tables_dir, "documents")
    folder = fresh_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
