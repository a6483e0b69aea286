"""Byte-level BPE encoding and decoding of texts of any length.

A text is encoded pre-token by pre-token, so it may be cut wherever one ends. Long texts are cut into overlapping
chunks, which are pre-tokenised in parallel. A chunk that starts inside a pre-token soon falls into step with its
predecessor: from the first boundary that both see in their overlap, they agree. The text is stitched there, and the
pieces are encoded in parallel. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foglamp.llm.shingles import row_blocks

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: A boundary is certain when the pattern can see this many characters beyond it.
LOOK_AHEAD = 4


def read_ranks(path: str) -> bytes:
    """Contents of a rank file: a line for each token, with its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _bytes(encoding: tiktoken.Encoding, token_ids: bytes | None) -> bytes | None:
    return None if token_ids is None else encoding.decode_bytes(np.frombuffer(token_ids, dtype="<u4").tolist())


def _encoded(rows: DataFrame, keys: list[str], ranks: bytes, columns: list[str]) -> DataFrame:
    """keys, token_ids and, if it is among columns, decoded of every row, its text encoded in one piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                ids = [np.array(encoding.encode_ordinary(x), dtype="<u4").tobytes() for x in part.column("text").to_pylist()]
                made = [pa.array(ids, pa.binary())]
                if "decoded" in columns:
                    made.append(pa.array([_bytes(encoding, x) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays([*map(part.column, keys), *made], [*keys, *columns])

    types = dict(rows.dtypes)
    return rows.select(*keys, "text").mapInArrow(run, ", ".join([*(f"{k} {types[k]}" for k in keys), *(f"{c} binary" for c in columns)]))


def _boundaries(chunk: int, overlap: int):
    """Where a chunk can be cut: starts of pre-tokens in its first ``overlap`` characters, and beyond its first ``chunk``.

    White space before a cut would end its piece, where the pattern reads it differently, so there is no cut after any.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(PATTERN)
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text").to_pylist():
                starts = np.array([m.start() for m in pattern.finditer(text) if m.start() == 0 or not text[m.start() - 1].isspace()],
                                  dtype=np.int32)
                heads.append(starts[starts < overlap])
                tails.append(starts[(starts >= chunk) & (starts <= len(text) - LOOK_AHEAD)] - chunk)
            arrays = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("key", "chunk", "text")), *arrays],
                                             ["key", "chunk", "text", "head", "tail"])
    return run


def _encoded_long(texts: DataFrame, ranks: bytes, columns: list[str], chunk: int, overlap: int) -> DataFrame:
    """key and columns of long texts (key, text)."""
    cut = stitched(texts, chunk, overlap)
    pieces = cut.where("not lost").select("key", "chunk", F.expr("substring(text, start + 1, end - start)").alias("text"))
    parts = _encoded(pieces, ["key", "chunk"], ranks, columns).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("chunk", *columns))).alias("parts"))
    joined = [F.unhex(F.array_join(F.transform(F.col("parts")[c], F.hex), "")).alias(c) for c in columns]
    # A pre-token longer than the overlap leaves nowhere to stitch; such a text is encoded in one piece.
    whole = texts.join(cut.where("lost").select("key").distinct(), "key", "left_semi")
    return parts.select("key", *joined).union(_encoded(whole, ["key"], ranks, columns))


def stitched(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Overlapping chunks of long texts (key, text) with start and end of the piece that each contributes.

    ``lost`` marks the texts in which some neighbours never fall into step.
    """
    last = F.floor((F.length("text") - 1) / chunk).cast("int")
    chunks = texts.select("key", "text", F.explode(F.sequence(F.lit(0), last)).alias("chunk")).select(
        "key", "chunk", F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
    seen = chunks.repartition("key", "chunk").mapInArrow(
        _boundaries(chunk, overlap), "key string, chunk int, text string, head array<int>, tail array<int>")
    order = Window.partitionBy("key").orderBy("chunk")
    meeting = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    cut = seen.withColumn("start", F.when(F.col("chunk") == 0, 0).otherwise(meeting))
    return cut.withColumn("end", F.coalesce(F.lead("start").over(order) + chunk, F.length("text"))).withColumn(
        "lost", F.max(F.col("start").isNull()).over(Window.partitionBy("key")))


def encode(docs: DataFrame, ranks: bytes, round_trip: bool = False, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id and token_ids of every whole text: its ids as little-endian unsigned 32-bit integers.

    With ``round_trip`` also decoded, the bytes that the ids stand for, made where the ids are still in memory. Special
    tokens are not recognised. Null and empty texts have no ids; repeated rows stay; other columns are ignored. Texts of
    more than ``chunk + overlap`` characters are encoded in chunks; the ids are the same for any sizes.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk + overlap
    columns = ["token_ids", "decoded"] if round_trip else ["token_ids"]
    long = rows.where(is_long).withColumn("key", F.sha2("text", 256))
    encoded = _encoded_long(long.select("key", "text").dropDuplicates(["key"]), ranks, columns, chunk, overlap)
    return _encoded(rows.where(~is_long), ["doc_id"], ranks, columns).union(
        long.select("doc_id", "key").join(encoded, "key").select("doc_id", *columns))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds decoded, the bytes that token_ids stand for, to every row. Null ids give null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            texts = [_bytes(encoding, x) for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def token_digests(docs: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, number of tokens, and checksums of the ids and of the text that they decode to."""
    return encode(docs, ranks, True, chunk, overlap).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token digests of all documents, by the ranks in the tokenizer folder (default: TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
