"""From raw documents to token ids for training a language model.

Each stage works on all that the one before it kept, and its result is written
as Parquet before the next one starts, so a lost executor costs no more than
the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import byte_bpe, decontamination, language_id, near_duplicates, quality
from farebox.session import run_folder
from farebox.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not clear."""
    return language_id.keep_identified(docs)


def rate_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_first_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode_texts(docs, byte_bpe.default_rank_file())


STAGES = [
    ("language identification", identify_language),
    ("quality", rate_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What all stages leave of the documents of ``sf_dir``, with their token ids."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
