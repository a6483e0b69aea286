"""Near-duplicate clusters against a brute-force comparison of word shingles."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foglamp.llm import near_dedup
from foglamp.llm.shingles import shingle_sets


def brute_force(rows):
    """doc_id -> (set size, smallest doc_id reachable), from plain Python sets."""
    sets = {}
    for doc_id, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders, parent = defaultdict(list), {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    for a, b in {p for h in holders.values() for p in combinations(sorted(h), 2)}:
        if root(a) != root(b) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


def result(spark, rows, schema="doc_id long, text string"):
    out = near_dedup.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in out if r["doc_id"] is not None)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out}


def test_documents_match_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert result(spark, rows) == brute_force(rows)


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of a few texts, so that a small group takes the path of a very large one."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_dedup, "BUCKET_MEMBERS", 20)


def test_large_group_of_near_copies_in_blocks(spark, small_blocks):
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(200)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(draw.choice((1, 3, 6, 9, 12))):
            words[draw.randrange(len(words))] = f"n{draw.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    assert result(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    text = "one two three four five six seven eight"
    rows = [(1, None, 1), (2, "", 2), (3, " \t\n", 3), (4, "One TWO", 4), (5, "one\u000btwo", 5), (6, "one two", 6),
            (7, text, 7), (8, text, 8), (8, text, 8), (None, text, 9), (9, "É a b c d", 1), (10, "é a b c d", 1)]
    out = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node long")).collect()
    assert len(out) == len(rows)
    by_id = {r["doc_id"]: tuple(r)[1:] for r in out}
    assert by_id[1] == by_id[2][:1] + (1, True) == (0, 1, True)
    assert by_id[4] == (1, 4, True) and by_id[5] == (1, 4, False) and by_id[6] == (1, 6, True)
    assert by_id[8] == (4, 7, False) and by_id[None] == (4, None, True)
    assert by_id[10][1] == 10
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_are_hashed_in_blocks_alike(monkeypatch):
    texts = pa.array([" ".join(f"w{i % 977}" for i in range(5000)), "a b", None, "x" * 300 + " y"])
    whole = [s.tolist() for s in shingle_sets(texts)]
    monkeypatch.setattr("foglamp.llm.shingles.BLOCK_BYTES", 64)
    assert [s.tolist() for s in shingle_sets(texts)] == whole
    assert [len(s) for s in whole] == [977, 1, 0, 1]


def test_odd_sketch_estimates_similarity():
    draw = np.random.default_rng(5)
    values = draw.integers(0, 1 << 63, 1200, dtype=np.uint64)
    sets = [np.unique(values[:1000]), np.unique(values[100:1100])]
    a, b = near_dedup.odd_sketches(near_dedup.minhashes(sets))
    assert near_dedup.estimated_similarity(a, b[None])[0] == pytest.approx(900 / 1100, abs=0.12)


def test_band_keys_are_not_gathered_in_the_driver(spark, monkeypatch):
    plans = []
    keep = near_dedup.written
    monkeypatch.setattr(near_dedup, "written", lambda df: plans.append(df._jdf.queryExecution().toString()) or keep(df))
    rows = [(i, [7 + i // 2], b"\1" * 64) for i in range(4)]
    classes = keep(spark.createDataFrame(rows, "node long, bands array<long>, sketch binary"))
    found = near_dedup._candidates(classes)
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 0), (2, 2), (3, 2)]
    assert plans and not [p for p in plans if "BroadcastHashJoin" in p]
