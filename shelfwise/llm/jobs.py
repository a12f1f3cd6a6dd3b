"""The corpus operators as jobs over a folder of Parquet tables: documents,
embeddings, conversations, benchmark and labels. Each job is a function of the
session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, decontaminate, language, lines, neighbours, simhash, substrings, tokenfile, topk, toxicity
from shelfwise.llm.common import read, sized_broadcast
from shelfwise.session import checkpoint_dir, work_dir

END_ID = 2


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a row from its key."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def simhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read(spark, source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, by models that never saw the held-out fourth."""
    checkpoint_dir(spark)
    docs = read(spark, source, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def token_file_documents(spark: SparkSession, source: str) -> DataFrame:
    """Write every document's token ids to a token file, and list from the file
    where each document starts, its number of ids and their checksum."""
    path = work_dir(spark, "token-ids")
    tokenfile.write(read(spark, source, "documents"), path, tokenizer_file(), END_ID)
    return tokenfile.ids_crc32(tokenfile.read(spark.read.parquet(path)))


def token_round_trips(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, with digests of ids and decoded text."""
    return bpe.round_trip_digests(read(spark, source, "documents"), tokenizer_file())


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more
    that also occur elsewhere: counts, and a digest of the words kept."""
    kept = substrings.remove_repeats(read(spark, source, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def site_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the lines that are boilerplate on its source."""
    checkpoint_dir(spark)
    return lines.drop_boilerplate(read(spark, source, "documents"), "source", "text").select(
        "doc_id", "source", "n_lines", "n_dropped", "text")


def benchmark_copies(spark: SparkSession, source: str) -> DataFrame:
    """Every benchmark item found in a document, edited copies included."""
    return decontaminate.find_items(read(spark, source, "documents"), read(spark, source, "benchmark"))


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding, by inner product."""
    return neighbours.nearest(read(spark, source, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def embedding_top_scores(spark: SparkSession, source: str) -> DataFrame:
    """The 5 highest scoring vectors of every 50th embedding, exactly."""
    return topk.top_k(read(spark, source, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of every document, by a classifier that never saw the held-out fifth's labels."""
    docs = read(spark, source, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    labels = read(spark, source, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(sized_broadcast(labels), "doc_id"))
    return toxicity.classify(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "score", "predicted")
