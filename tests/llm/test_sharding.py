"""Extendible hashing: limits, directory and single large rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from foglamp.llm.sharding import shards


def test_only_oversized_buckets_split(spark, documents):
    rows = [(i, len(t)) for i, t in documents] + [(1000, 50_000), (1001, None)]
    got = shards(spark.createDataFrame(rows, "doc_id long, size long"), "doc_id", F.col("size"), 20_000).collect()
    assert {r["doc_id"]: r["n_bytes"] for r in got} == {i: s or 0 for i, s in rows}
    content = defaultdict(list)
    for r in got:
        assert len(r["shard"]) == r["depth"]
        content[r["shard"]].append(r["n_bytes"])
    assert all(sum(v) <= 20_000 or v == [50_000] for v in content.values())
    # Every split was needed, and no shard's prefix lies within another's.
    for shard in content:
        parent = shard[:-1]
        assert not shard or sum(sum(v) for k, v in content.items() if k.startswith(parent)) > 20_000
        assert [k for k in content if k.startswith(shard)] == [shard]


def test_odd_rows(spark, odd_documents, odd_rows, no_documents):
    size = F.octet_length("text")
    got = shards(odd_documents, "doc_id", size, 1000)
    assert got.count() == len(odd_rows)
    assert got.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert {r["shard"] for r in shards(odd_documents, "doc_id", size, 10 ** 9).collect()} == {""}
    assert shards(no_documents, "doc_id", size, 1000).count() == 0
