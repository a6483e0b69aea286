"""Documents shared by the tests of the corpus operators."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, size string, shard int, " + \
    ", ".join(f"{name} string" for name in ("quality", "depth", "_id", "_size", "_row", "label", "kept", "key", "row", "repeats", "n_bytes"))


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    """The documents of the smallest corpus as (doc_id, text) pairs."""
    return [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty, blank and very long texts, repeated rows and one repeated id."""
    draw = random.Random(1)
    long = " ".join("".join(draw.choice("abcdeé'1") for _ in range(draw.randrange(1, 9))) for _ in range(60_000))
    texts = [None, "", " \t\n", "It's  two\n\nlines.\n", "a\u000bb\u000cc d", "\U0001f600 don't <|endoftext|>", long, "x" * 90_000]
    rows = [(k, t, None, "s" if k % 2 else None, None) for k, t in enumerate(texts)]
    return [*rows, rows[3], rows[6], (3, "another text", "en", "s", 1), (None, "no id", "en", "t", 5), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The odd rows as a table with extra columns, some named like those that operators use themselves."""
    return spark.createDataFrame([(*r, "h", "s", 1, *"qdirwlkeopb") for r in odd_rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
