"""Exact deduplication against an index of texts seen before.

The index is a minimal perfect hash over the distinct digests of the history, in shards: n digests occupy exactly n
slots, and a slot holds the full digest and where that text's best copy is. A new digest is looked up with a few bit
tests and compared byte by byte with what its slot holds; only then is it a repeat. Digests without a match are grouped
among themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp.llm.batches import key_groups
from foglamp.llm.shingles import mixed, row_blocks
from foglamp.sources.publish import written

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Distinct digests in a shard, on average.
SHARD_DIGESTS = 200_000
GROUP = "digest binary, n_chars long, keep_id long, group_size long"


@dataclass
class PerfectHash:
    """Gives each of n known keys its own slot below n, and any other key some slot or none.

    Keys that are alone at their place of a bit table keep it; the others go on to a table of their own.
    """

    tables: list[np.ndarray]
    before: list[int]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys[:, 0] + mixed(keys[:, 1] + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """From distinct keys of two 64-bit integers each."""
        tables, before, done = [], [], 0
        while len(keys):
            place = cls._place(keys, len(tables), 2 * len(keys))
            count = np.bincount(place, minlength=2 * len(keys))
            tables.append(np.cumsum(count == 1) * (count == 1))
            before.append(done)
            done += int((count == 1).sum())
            keys = keys[count[place] > 1]
        return cls(tables, before)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for one that is surely unknown."""
        out = np.full(len(keys), -1, dtype=np.int64)
        for level, (table, before) in enumerate(zip(self.tables, self.before)):
            open_ = np.flatnonzero(out < 0)
            rank = table[self._place(keys[open_], level, len(table))]
            out[open_[rank > 0]] = before + rank[rank > 0] - 1
        return out


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest (SHA-256 of the text without white space) and n_chars (code points of the whole text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                texts = part.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
                digests = [hashlib.sha256(x.translate(None, WHITE_SPACE)).digest() for x in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(digests, pa.binary()), part.column("n_chars")],
                                                 ["doc_id", "digest", "n_chars"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).mapInArrow(
        run, "doc_id long, digest binary, n_chars long")


def _groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: its best copy (longest original text, then smallest doc_id) and how many there are."""
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id")))
    return digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")).select(
        "digest", F.col("best.n_chars").alias("n_chars"), (-F.col("best.id")).alias("keep_id"), "group_size")


def _keys(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint64).reshape(-1, 4)


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of each shard after the arrivals: its index, updated where a digest came again, and what is new."""
    names = ["digest", "n_chars", "keep_id", "group_size"]
    for shard in key_groups(batches, "shard"):
        new = shard.column("is_new").to_numpy(zero_copy_only=False)
        keys = _keys(shard.column("digest"))
        chars, ids, sizes = (shard.column(n).fill_null(np.iinfo(np.int64).max).to_numpy() for n in names[1:])
        index = PerfectHash.build(keys[~new, :2])
        holder = np.empty((~new).sum(), dtype=np.int64)
        holder[index.slots(keys[~new, :2])] = np.flatnonzero(~new)
        arrived = np.flatnonzero(new)
        slot = index.slots(keys[arrived, :2])
        known = holder[np.maximum(slot, 0)] if len(holder) else np.zeros(len(slot), np.int64)
        repeat = (slot >= 0) & (keys[known] == keys[arrived]).all(axis=1)
        old, again = known[repeat], arrived[repeat]
        better = (chars[again] > chars[old]) | ((chars[again] == chars[old]) & (ids[again] < ids[old]))
        chars, ids, sizes = chars.copy(), ids.copy(), sizes.copy()
        sizes[old] += sizes[again]
        chars[old[better]], ids[old[better]] = chars[again[better]], ids[again[better]]
        stays = np.ones(len(new), dtype=bool)
        stays[again] = False
        ids = pa.array(ids, mask=ids == np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays([shard.column("digest"), pa.array(chars), ids, pa.array(sizes)], names).filter(pa.array(stays))


def merged_groups(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Groups of equal texts (digest, n_chars, keep_id, group_size) after ``arrivals`` joined the groups of ``history``.

    Both are groups of distinct digests. The result can serve as the next history.
    """
    rows = written(history.withColumn("is_new", F.lit(False)).union(arrivals.withColumn("is_new", F.lit(True))))
    count = max(1, rows.count() // SHARD_DIGESTS)
    parts = max(count, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(parts))).repartition(parts, "shard").sortWithinPartitions(
        "shard").mapInArrow(_looked_up, GROUP)


def exact_duplicates(docs: DataFrame, is_history) -> DataFrame:
    """Which copy stays of every group of documents whose texts are equal without white space.

    Returns one row per document: doc_id, keep_id, group_size, kept and text_sha256. Of equal texts the longest original
    stays, then the smallest doc_id. Null, empty and blank texts are equal to each other. ``is_history`` (a condition on
    doc_id) says which documents the index is built on; it never changes the result. A row without doc_id stays only if
    its group has no other, and rows that repeat a doc_id stay or go together.
    """
    digests = written(text_digests(docs))
    past = F.coalesce(is_history, F.lit(False))
    groups = merged_groups(_groups(digests.where(past)), _groups(digests.where(~past)))
    return digests.select("doc_id", "digest").join(groups.drop("n_chars"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def earlier_half(docs: DataFrame):
    """Condition for the documents in the lower half of the range of ids, which arrived first."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") <= (low + high) // 2 if low is not None else F.lit(False)


def corpus_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents: the later half of the ids is looked up in an index of the earlier half."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return exact_duplicates(docs, earlier_half(docs))
