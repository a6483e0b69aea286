"""Exact token counts for every prefix of a text.

No token crosses white space, so the count of a prefix is the count of the prefix before its last word plus that word's
own tokens. The table of these sums answers how long a text is and where to cut it for a budget, without encoding again.
Where a cut falls inside a word, ``prefix_tokens`` has the counts of all of that word's prefixes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foglamp.llm.prefix_tokens import PrefixCounter
from foglamp.llm.shingles import row_blocks, text_buffer

#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class _Counter:
    """Tokens of a word, remembered."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}

    def counts(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := [w for w in set(words) if w not in self.known]:
            found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            self.known.update(zip(new, map(len, found)))
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int32, count=len(words))


@lru_cache(maxsize=1)
def _counter(tokenizer: str) -> _Counter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Counter(tokenizer)


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes, word_ends and token_counts: after each word, its end in code points and the tokens up to there.

    ``tokenizer`` is the JSON text of a tokenizer whose tokens never cross white space. Begin, end and other added
    tokens do not count; special strings inside a text are handled as by default. Null, empty and blank texts have
    empty lists. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                texts = part.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
                data, offsets = text_buffer(pa.array([x + b"\n" for x in texts], pa.large_binary()))
                space = (data == 32) | ((data >= 9) & (data <= 13))
                ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
                at = np.searchsorted(ends, offsets)
                tokens = np.concatenate(([0], np.cumsum(counter.counts(data.tobytes().split()))))
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                row = np.repeat(np.arange(len(texts)), np.diff(at))
                lists = [(points[ends] - points[offsets[row]]), tokens[1:] - tokens[at[row]]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets) - 1), *(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x, pa.int32())) for x in lists)],
                    ["doc_id", "n_bytes", "word_ends", "token_counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_bytes long, word_ends array<int>, token_counts array<int>")


def total(token_counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(token_counts, F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix(word_ends: Column, token_counts: Column, budget: int) -> Column:
    """Code points of the longest prefix of whole words that has at most ``budget`` tokens."""
    fitting = F.size(F.filter(token_counts, lambda n: n <= budget))
    return F.when(fitting > 0, F.try_element_at(word_ends, fitting)).otherwise(0)


def cut_to_budget(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """doc_id, n_chars and n_tokens of the longest prefix of each text that has at most ``budget`` tokens.

    The prefix may end inside a word, so texts without white space are cut as well, but never inside a character with its
    marks. A text that fits is kept whole; otherwise white space at the cut is left out. Null counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, inside = _counter(tokenizer), PrefixCounter(tokenizer)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                cuts = []
                for text in part.column("text").fill_null("").to_pylist():
                    words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
                    totals = np.concatenate(([0], np.cumsum(counter.counts([w[0].encode() for w in words]))))
                    fitting = int(np.searchsorted(totals, budget, side="right")) - 1
                    if fitting == len(words):
                        cuts.append((len(text), totals[-1]))
                        continue
                    cut = (words[fitting - 1].end() if fitting else 0, totals[fitting])
                    here = [(words[fitting].start() + k, totals[fitting] + n) for k, n in inside.counts(words[fitting][0])]
                    cuts.append(max([cut, *(c for c in here if c[1] <= budget)]))
                chars, tokens = zip(*cuts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(chars, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_chars", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_chars long, n_tokens long")


def corpus_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed ``limit`` tokens."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    n_tokens = total(F.col("token_counts"))
    return prefix_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer).select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
