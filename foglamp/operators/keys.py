"""Surrogate keys.

``position_keys`` numbers the rows of a large file-backed table 1..n in file
order without sorting or shuffling it: rows are grouped into fixed-size chunks
of their file, chunk sizes are counted (a tiny aggregate), cumulative offsets
are computed over that small table, and each row's key is its chunk offset
plus its place in the chunk.

``ordered_keys`` numbers a small table (a dimension) 1..n by a sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foglamp.sources.publish import written


CHUNK_ROWS = 1 << 22


def position_keys(df: DataFrame, name: str, file_col: str, row_col: str,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``name``: dense keys 1..n in (file, row) order.

    The input must hold every row of its files (apply filters after keying),
    so that each chunk of ``chunk_rows`` rows is complete and a row's place in
    its chunk is its row number modulo ``chunk_rows``.
    """
    chunk = (F.col(row_col) / F.lit(chunk_rows)).cast("long")
    keyed = df.withColumn("_chunk", chunk)
    counts = keyed.groupBy(F.col(file_col).alias("_kf"), F.col("_chunk").alias("_kc")).agg(
        F.count(F.lit(1)).alias("_n"))
    # One row per chunk of the input: small next to the data, ordered globally.
    w = Window.orderBy("_kf", "_kc").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_kf", "_kc", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    offsets = written(offsets)
    joined = keyed.join(offsets, (F.col(file_col) == F.col("_kf")) & (F.col("_chunk") == F.col("_kc")))
    key = F.col("_off") + F.pmod(F.col(row_col), F.lit(chunk_rows)) + F.lit(1)
    return joined.withColumn(name, key.cast("long")).drop("_chunk", "_kf", "_kc", "_off")


def ordered_keys(df: DataFrame, name: str, order_by: Sequence[Column], dtype: str = "int") -> DataFrame:
    """Add ``name``: keys 1..n in the given order.

    Meant for small tables such as dimensions, whose size is bounded by the
    number of distinct labels, since the numbering runs in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast(dtype))


def content_keys(df: DataFrame, name: str, buckets: int | None = None, chunk_rows: int = 1 << 20) -> DataFrame:
    """Add ``name``: dense keys 1..n for a table without file positions.

    Identical rows are interchangeable, so copies are first collapsed into
    (row, copies) by a partial aggregate; the distinct rows are numbered
    within hash buckets in content order, and each distinct row receives a
    range of ``copies`` keys. Ranges are emitted in chunks of at most
    ``chunk_rows`` keys, and the chunks of large groups of copies are spread
    over tasks, so a row repeated a billion times does not load one task.
    The result does not depend on partitioning.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(16, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    b = distinct.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    order = [F.col(c).asc_nulls_first() for c in cols]
    before = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_within", F.coalesce(F.sum("_copies").over(before), F.lit(0)))
    totals = b.groupBy("_bucket").agg(F.sum("_copies").alias("_n"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_bucket").alias("_kb"), F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    starts = b.join(offsets, b["_bucket"] == offsets["_kb"]).select(
        *cols, "_copies", (F.col("_off") + F.col("_within")).alias("_start"))
    chunks = starts.select(
        *cols, "_copies", "_start",
        F.explode(F.sequence(F.lit(0), ((F.col("_copies") - 1) / F.lit(chunk_rows)).cast("long"))).alias("_c"))
    chunks = chunks.select(
        *cols, "_copies",
        (F.col("_start") + F.col("_c") * chunk_rows).alias("_s"),
        F.least(F.lit(chunk_rows).cast("long"), F.col("_copies") - F.col("_c") * chunk_rows).alias("_len"))
    # Only descriptors of large groups move, so this shuffle is tiny.
    hot = chunks.where(F.col("_copies") > chunk_rows).repartition("_s")
    cold = chunks.where(F.col("_copies") <= chunk_rows)
    ranges = cold.unionByName(hot)
    rows = ranges.select(*cols, "_s", F.explode(F.sequence(F.lit(0), F.col("_len") - 1)).alias("_i"))
    return rows.select(*cols, (F.col("_s") + F.col("_i") + 1).cast("long").alias(name))
