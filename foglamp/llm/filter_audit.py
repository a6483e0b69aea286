"""What each filter of a chain really removes, whatever the order in which the filters run.

Every document gets one bit for each filter that it fails. Documents are then counted by bit combination, and every
figure of every order follows from these few counts: no order needs to be run over the corpus.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def repeated_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text hash of every document (doc_id, text) whose text a document with a smaller doc_id has as well.

    The first document of each text that occurs more than once is looked up by hash, exact text and smaller doc_id. So a
    group of copies of any size meets one row, and texts that occur once don't move. A null doc_id has no smaller one and
    is smaller than none.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("digest"))
    firsts = hashed.groupBy("hash", "digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).where("copies > 1")
    texts = docs.join(firsts.select("doc_id").distinct(), "doc_id", "left_semi").select(
        F.xxhash64("text").alias("hash"), F.col("text").alias("first_text"), F.col("doc_id").alias("first_id"))
    rows = docs.withColumn("hash", F.xxhash64("text"))
    return rows.join(texts, (rows["hash"] == texts["hash"]) & (F.col("text") == F.col("first_text")) & (
        F.col("first_id") < F.col("doc_id")), "left_semi").select("doc_id", "hash")


def word_and_character_failures(text: Column) -> dict[str, Column]:
    """A: few words, B: repetitive, C: many capitals, D: code or table characters. Words are case-sensitive."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, part: str, failures: dict[str, Column], good: DataFrame, toxic: DataFrame,
                   repeats: str = "E") -> DataFrame:
    """part, bits, docs, good, toxic: number of documents for each combination of failed filters.

    ``failures`` are conditions on ``text``; filter ``repeats`` removes repeated texts. Bit k stands for the k-th filter,
    ``repeats`` being last. ``good`` and ``toxic`` list doc_ids. Null texts are empty, a null part is the empty string,
    documents in neither list count in ``docs`` only, repeated rows count as often as they occur.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    bit = lambda k, failed: F.when(failed, 1 << k).otherwise(0)
    own = reduce(Column.__add__, (bit(k, c) for k, c in enumerate(failures.values())))
    again = repeated_texts(rows.select("doc_id", "text")).distinct().withColumn("bit", F.lit(1 << len(failures)))
    labels = good.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(1).alias("good"), F.lit(0).alias("toxic")).union(
        toxic.select(F.col("doc_id").cast("long"), F.lit(0), F.lit(1))).groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    given = lambda c: F.coalesce(c, F.lit(0))
    return rows.select("doc_id", "part", F.xxhash64("text").alias("hash"), own.alias("own")).join(
        again, ["doc_id", "hash"], "left").join(labels, "doc_id", "left").groupBy(
        "part", (F.col("own") + given("bit")).alias("bits")).agg(
        F.count("*").alias("docs"), F.sum(given("good")).alias("good"), F.sum(given("toxic")).alias("toxic"))


def order_effects(counts: DataFrame, filters: str) -> DataFrame:
    """What every filter removes at every step of every order of ``filters``, from the counts of bit combinations.

    Returns part, filter_order, step (from 1) and numbers of documents: kept after the step, removed by it, redundant
    (failing its filter, but removed earlier), unique_fails (failing no other filter), good_lost and toxic_lost (removed by
    it), and shapley, what its filter removes in all orders together. Parts without documents don't exist.
    """
    steps = [(filters.index(f), k + 1, sum(1 << filters.index(g) for g in order[:k]), "".join(order))
             for order in permutations(filters) for k, f in enumerate(order)]
    table = F.from_json(F.lit(str([list(s) for s in steps]).replace("'", '"')), "array<array<string>>")
    each = counts.withColumn("s", F.explode(table)).select(
        "*", F.lit(1).alias("one"), *(F.col("s")[k].cast("int").alias(n) for k, n in enumerate(("filter", "step", "earlier"))), F.col("s")[3].alias("filter_order"))
    own = F.call_function("shiftleft", F.col("one"), F.col("filter"))
    fails, before = F.col("bits").bitwiseAND(own) != 0, F.col("bits").bitwiseAND(F.col("earlier")) != 0
    total = lambda condition, name, of="docs": F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long").alias(name)
    # Of a document's k failed filters, each comes first in the same number of orders.
    share = F.lit(factorial(len(filters))) / F.bit_count("bits")
    return each.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~before, "kept"), total(fails & ~before, "removed"), total(fails & before, "redundant"),
        total(F.col("bits") == own, "unique_fails"), total(fails & ~before, "good_lost", "good"), total(fails & ~before, "toxic_lost", "toxic"),
        F.sum(F.when(fails, F.round(F.col("docs") * share).cast("long")).otherwise(0)).alias("shapley"))


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five text filters on all documents, by language and in all 120 orders."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    counts = failure_counts(docs, "lang", word_and_character_failures(F.col("text")), labels.where("quality = 1"), labels.where("toxic = 1"))
    return order_effects(counts, "ABCDE")
