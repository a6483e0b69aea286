"""Prepares a text corpus for training: drops poor documents and copies, mixes the sources and encodes the rest.

Every stage takes (spark, docs, folder), works on all documents that its predecessor kept, and returns documents again;
the last returns their tokens. ``folder`` holds the corpus tables, of which ``labels`` trains the quality classifier.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from foglamp.sources.publish import written


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the text classifier and their site's record call good."""
    weights = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, lambda rows: quality.quality_scores(rows, weights, "source", "lang").where(
        F.col("quality") < quality.LEAST_QUALITY))


def one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The best copy of each group of equal texts."""
    return _without(docs, lambda rows: exact_dedup.exact_duplicates(rows, exact_dedup.earlier_half(rows)).where(~F.col("kept")))


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, lambda rows: near_dedup.near_duplicates(rows).where(~F.col("kept")))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: a document taken twice occurs twice."""
    # The mix treats rows alike that have the same id, source and size, so these three find a row's count.
    counts = mixing.mix(docs, F.array("source"), mixing.words(F.col("text")), mixing.cycled_weights).select(
        "doc_id", F.col("sources")[0].alias("source"), "size", "repeats").distinct()
    rows = docs.select(F.struct("*").alias("row"), mixing.words(F.col("text")).alias("words"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source")) & (F.col("words") == F.col("size"))
    return rows.join(counts, same).where("repeats > 0").withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with checksums of the ids and of what they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.token_digests(docs, ranks)


def _with_keys(docs: DataFrame) -> DataFrame:
    """(key, row) of every document; the key differs in every row and sorts like doc_id, nulls last.

    It is doc_id itself unless that is null or repeated somewhere; then the rows are numbered, and written so that the
    numbers stay the same for all who read them.
    """
    rows = docs.select(F.struct("*").alias("row"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return rows.select(F.col("row.doc_id").alias("key"), "row")
    return written(rows.orderBy(F.col("row.doc_id").asc_nulls_last(), F.xxhash64("row.text")).select(
        F.monotonically_increasing_id().alias("key"), "row"))


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of docs but those that ``dropped`` returns; it sees each row under a doc_id of its own."""
    rows = _with_keys(docs)
    columns = [F.col("key" if c == "doc_id" else f"row.`{c}`").alias(c) for c in docs.columns]
    return rows.join(dropped(rows.select(*columns)).select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_copy),
    ("near-duplicates", one_of_similar),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
