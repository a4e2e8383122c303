"""From raw documents to packed training sequences.

Each stage takes what the one before kept and writes it as Parquet, so a run
that loses executors, or is watched part-way, starts from finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope.llm.decontamination import drop_contaminated
from leadscope.llm.exact import drop_exact_duplicates
from leadscope.llm.language import keep_known_languages, learn_filters
from leadscope.llm.packing import default_tokenizer, pack_documents
from leadscope.llm.similar import drop_similar
from leadscope.llm.tables import documents, stored


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the corpus itself teaches; texts without letters go."""
    return keep_known_languages(docs, learn_filters(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 0.8 alike."""
    return drop_similar(docs)


def clear_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The remaining documents' pieces with their places in sequences of 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("known languages", known_languages),
    ("distinct texts", distinct_texts),
    ("dissimilar texts", dissimilar_texts),
    ("clear of benchmarks", clear_of_benchmarks),
    ("packed", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages in order to all documents and return the last one's result."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
