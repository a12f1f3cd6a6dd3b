"""A corpus pipeline: keep documents in a known language, drop boilerplate
lines, near duplicates and benchmark copies, and encode what is left.

Each stage takes the documents that its predecessor kept. All but the last
return them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import bpe, decontaminate, jobs, language, lines, simhash
from shelfwise.llm.common import read
from shelfwise.session import checkpoint_dir, work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the models, trained on these documents, recognise."""
    checkpoint_dir(spark)
    return language.keep_recognised(docs, language.train(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that are boilerplate on their source."""
    checkpoint_dir(spark)
    return lines.drop_boilerplate(docs, "source", "text").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document left."""
    return bpe.encode(docs, jobs.tokenizer_file())


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result as Parquet for the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{work_dir(spark, 'corpus')}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
