"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of each row's hash. It starts as one bucket; a bucket over the limit splits on
its next bit, and only that one does, until every bucket fits. So shard sizes stay even when sizes of rows do not, and
when the data grow, most shards keep their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp.sources.publish import written

#: Cells that the directory is planned on, for each shard of full size.
CELLS = 32
#: The longest prefix of a 64-bit hash that a non-negative long holds.
MOST_BITS = 63


def _prefix(bits: int) -> Column:
    """The first bits of the hash, as a number."""
    return F.shiftright("hash", MOST_BITS - bits)


def _split(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """(cell, depth): for each cell, which is a prefix of ``bits`` bits, how many of them its bucket uses.

    A bucket is as deep as its parents need to split: one more than the longest prefix of the cell that is over the limit.
    """
    prefix = F.call_function("shiftright", F.col("cell"), (F.lit(bits) - F.col("depth")).cast("int")).alias("prefix")
    levels = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).select("*", prefix)
    over = levels.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("n_bytes")).where(F.col("n_bytes") > limit)
    split = levels.join(over.select("depth", "prefix"), ["depth", "prefix"]).groupBy("cell").agg((F.max("depth") + 1).alias("depth"))
    return cells.select("cell").join(split, "cell", "left").select("cell", F.coalesce("depth", F.lit(0)).alias("depth"))


def shards(rows: DataFrame, key: str, size: Column, limit: int) -> DataFrame:
    """Adds shard, depth and n_bytes to every row.

    ``shard`` is the bucket's hash prefix as a string of ``depth`` bits. Every shard's sizes add up to ``limit`` at most,
    unless it holds a single key: rows with the same key stay together, and a row over the limit has a shard of its own.
    A null key is a key like any other; a null size counts as 0. Columns of these three names are replaced, all others stay.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "depth", "n_bytes")]
    hashed = rows.select(F.struct(*kept, F.lit(None).alias("_")).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"),
                         F.shiftrightunsigned(F.xxhash64(F.col(key)), 1).alias("hash"))
    light = written(hashed.groupBy("hash").agg(F.sum("n_bytes").alias("n_bytes")))
    total = light.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(MOST_BITS, (total * CELLS // limit).bit_length())
    cells = light.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("keys"))
    planned = written(_split(cells, bits, limit).join(cells, "cell"))
    # A cell that is still too large holds a very large row or many: plan it again on whole hashes.
    large = (F.col("depth") > bits) & (F.col("keys") > 1)
    deep = light.withColumn("cell", _prefix(bits)).join(planned.where(large).select("cell"), "cell", "left_semi")
    deeper = _split(deep.select(F.col("hash").alias("cell"), "n_bytes"), MOST_BITS, limit).select(
        F.col("cell").alias("hash"), F.least("depth", F.lit(MOST_BITS)).alias("deeper"))
    depths = light.withColumn("cell", _prefix(bits)).join(planned.select("cell", "depth"), "cell").join(
        deeper, "hash", "left").select("hash", F.coalesce("deeper", F.least("depth", F.lit(bits))).alias("depth"))
    name = F.substring(F.lpad(F.bin("hash"), MOST_BITS, "0"), F.lit(1), F.col("depth"))
    fields = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "depth", "n_bytes")]
    return hashed.join(depths, "hash").select(*fields, name.alias("shard"), "depth", "n_bytes")


def corpus_shards(spark: SparkSession, folder: str, limit: int = 64 << 20) -> DataFrame:
    """The shard of every document, by the UTF-8 size of its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = docs.select("doc_id", F.octet_length("text").alias("size"))
    return shards(sizes, "doc_id", F.col("size"), limit).select("doc_id", "shard", "depth", "n_bytes")
