"""Token ids and counts against the tokenizer libraries themselves."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foglamp.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def digests(ranks, text):
    ids = np.array(byte_bpe._encoding(ranks).encode_ordinary(text or ""), dtype="<u4")
    return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()


def test_ids_and_round_trip(spark, ranks, documents, odd_documents, odd_rows, no_documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    assert {tuple(r) for r in byte_bpe.token_digests(docs, ranks).collect()} == {(i, *digests(ranks, t)) for i, t in documents}
    got = sorted(map(tuple, byte_bpe.token_digests(odd_documents, ranks).collect()), key=str)
    assert got == sorted(((r[0], *digests(ranks, r[1])) for r in odd_rows), key=str)
    assert byte_bpe.token_digests(no_documents, ranks).count() == 0
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select("doc_id", F.col("decoded").cast("string"))
    assert {tuple(r) for r in decoded.collect()} == set(documents)


def test_stitching_of_short_chunks(spark, ranks, documents):
    draw = random.Random(6)
    parts = ["one", " two", "\n\n", "\t", "  ", " \n ", "it're", "'ll", "42", "?!", " é", "\u00a0", "\r\n", "x" * 30]
    mixed = ["".join(draw.choice(parts) for _ in range(draw.randrange(60, 400))) for _ in range(400)]
    rows = [*documents, *enumerate(mixed, 10_000), (1000, "it're  \n  " * 200), (1001, "z" * 500), (1002, " " * 700 + "end"), (1003, "a'll b've" * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = byte_bpe.token_digests(docs, ranks, chunk=50, overlap=40).collect()
    assert {tuple(r) for r in got} == {(i, *digests(ranks, t)) for i, t in rows}
    pieces = byte_bpe.stitched(docs.where("doc_id >= 10000").select(F.col("doc_id").cast("string").alias("key"), "text"), 50, 40)
    assert pieces.where("not lost and chunk > 0").count() > 1000


def test_counts_of_whole_texts_and_prefixes(spark, tokenizer, documents, odd_documents, odd_rows, no_documents):
    library = Tokenizer.from_str(tokenizer)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    got = token_counts.prefix_counts(docs, tokenizer).collect()
    texts = dict(documents)
    for row in got:
        text = texts[row["doc_id"]]
        assert row["n_bytes"] == len(text.encode())
        assert (row["token_counts"] or [0])[-1] == count(text)
        for k in range(0, len(row["word_ends"]), 97):
            assert row["token_counts"][k] == count(text[:row["word_ends"][k]])
    odd = token_counts.prefix_counts(odd_documents, tokenizer).select("doc_id", token_counts.total(F.col("token_counts"))).collect()
    assert sorted(map(tuple, odd), key=str) == sorted(((r[0], count(r[1])) for r in odd_rows), key=str)
    assert token_counts.prefix_counts(no_documents, tokenizer).count() == 0


def test_longest_prefix_within_a_budget(spark, tokenizer):
    rows = spark.createDataFrame([(1, " one  two three"), (2, "")], "doc_id long, text string")
    cut = lambda n: token_counts.longest_prefix(F.col("word_ends"), F.col("token_counts"), n)
    got = token_counts.prefix_counts(rows, tokenizer).orderBy("doc_id").select(cut(0), cut(2), cut(9)).collect()
    assert [tuple(r) for r in got] == [(0, 9, 15), (0, 0, 0)]
