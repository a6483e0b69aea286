"""Source mixes: targets, flow over overlapping sources and the documents taken."""

from collections import defaultdict

from pyspark.sql import functions as F

from foglamp.llm import mixing


def test_targets_share_the_excess_again():
    got = mixing.share_targets({"a": 10, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 1}, 210)
    assert got == {"a": 30.0, "b": 90.0, "c": 90.0}
    assert mixing.share_targets({}, {}, 0) == {} and mixing.share_targets({"a": 0}, {"a": 1}, 0) == {"a": 0.0}


def test_flow_prefers_fresh_tokens_and_reroutes():
    patterns = [(("a",), 100), (("a", "b"), 100), (("b",), 10)]
    assert mixing.cheapest_flow(patterns, {"a": 150, "b": 60}) == [100, 100, 10]
    # Source a first uses what both share, then gives it up for b.
    assert mixing.cheapest_flow([(("a", "b"), 100), (("a",), 100)], {"a": 100, "b": 100}) == [100, 100]
    assert mixing.cheapest_flow([(("a",), 10)], {"a": 1000}) == [30]


def test_documents_reach_the_targets(spark, odd_documents, odd_rows, no_documents):
    rows = [(k, ["a"] if k % 3 == 0 else ["b", "a"] if k % 3 == 1 else ["b"], 1 + k * 7 % 50) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, tokens long")
    wanted = {"a": 60_000, "b": 90_000}
    got = mixing.mix(docs, F.col("sources"), F.col("tokens"), lambda sizes: wanted).collect()
    assert abs(sum(r["size"] * r["repeats"] for r in got) - 150_000) < 60
    assert max(r["repeats"] for r in got) <= 3 and len(got) == 3000
    again = mixing.mix(docs.repartition(7), F.col("sources"), F.col("tokens"), lambda sizes: wanted).collect()
    assert {(r["doc_id"], r["repeats"]) for r in got} == {(r["doc_id"], r["repeats"]) for r in again}
    mix = lambda d: mixing.mix(d, F.array("source"), mixing.words(F.col("text")), mixing.cycled_weights)
    odd = mix(odd_documents).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["repeats"] <= 3 for r in odd)
    assert mix(no_documents).count() == 0


def test_corpus_mix_is_near_every_target(spark, sf001):
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in mixing.corpus_mix(spark, sf001).collect():
        source = (r["source_size"], r["target"])
        taken[source] += r["taken"]
        largest[source] = max(largest[source], r["size"])
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - s[1]) <= max(0.01 * s[1], 60) for s in taken)
