"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from foglamp.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    normal = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    for doc_id, text in rows:
        groups[normal(text)].append((-len(text or ""), float("inf") if doc_id is None else doc_id))
    best = {k: min(v)[1] for k, v in groups.items()}
    best = {k: None if v == float("inf") else v for k, v in best.items()}
    return sorted(((i, best[normal(t)], len(groups[normal(t)]), i == best[normal(t)], hashlib.sha256(normal(t).encode()).hexdigest())
                   for i, t in rows), key=str)


def test_any_history_gives_the_same_groups(spark, documents, odd_documents, odd_rows, no_documents):
    rows = [*documents, *((i + 500, f" {t}\n") for i, t in documents[:20]), *((i + 900, t) for i, t in documents[:90])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for history in (F.col("doc_id") < 100, F.lit(False), F.lit(True), F.col("doc_id") % 3 == 1):
        assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, history).collect()), key=str) == expected(rows)
    got = exact_dedup.exact_duplicates(odd_documents, exact_dedup.earlier_half(odd_documents))
    assert sorted(map(tuple, got.collect()), key=str) == expected([r[:2] for r in odd_rows])
    assert exact_dedup.exact_duplicates(no_documents, exact_dedup.earlier_half(no_documents)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(2).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    index = exact_dedup.PerfectHash.build(keys[:4000])
    assert sorted(index.slots(keys[:4000])) == list(range(4000))
    assert index.slots(keys[4000:]).max() < 4000
    assert list(exact_dedup.PerfectHash.build(keys[:0]).slots(keys[:2])) == [-1, -1]
