"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and
works on all that the step before it kept; all but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontaminate, jobs, language, packing, passages, simhash
from tillroll.llm.graph import stored

#: Languages to train on; None for all that the documents' labels name.
LANGUAGES = None


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in one of ``LANGUAGES`` and fill in missing labels; texts without a letter go."""
    return language.keep_languages(docs, LANGUAGES)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def passages_once(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave passages that several documents share only in the first of them."""
    return passages.remove_repeated_passages(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark text out of the documents."""
    return decontaminate.remove_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", passages_once),
    ("benchmark text", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written and read back before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
