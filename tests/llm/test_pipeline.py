"""The corpus pipeline: every stage keeps clean documents and drops what it should."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_in_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, docs, sf001))
        assert after.columns == columns
        counts.append(after.count())
        if name == "quality classifier":
            assert after.join(labels.where("quality = 0"), "doc_id").count() <= 2
            assert docs.join(labels.where("quality = 1"), "doc_id").join(after, "doc_id", "left_anti").count() <= 3
        if name == "exact dedup":
            text = F.regexp_replace("text", r"[\x20\x09-\x0D]", "")
            assert after.select(text).distinct().count() == counts[-1] == docs.select(text).distinct().count()
        docs = after
    assert counts[0] > counts[1] > counts[2] > counts[3]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == counts[-1]
    texts = docs.select("doc_id", F.sha2("text", 256)).distinct()
    assert texts.exceptAll(tokens.select("doc_id", "decoded_sha256").distinct()).count() == 0


def test_rows_without_an_id_of_their_own(spark, odd_documents, odd_rows, sf0001):
    rows = lambda docs: Counter((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect())
    every = Counter((r[0], r[1]) for r in odd_rows)
    assert rows(corpus_pipeline.good_quality(spark, odd_documents, sf0001)) <= every
    one = corpus_pipeline.written(corpus_pipeline.one_copy(spark, odd_documents, sf0001))
    # Texts without any visible character are equal; the longest of them stays.
    assert rows(one) == Counter({k: 1 for k in every if (k[1] or "").strip()} | {(2, " \t\n"): 1})
    assert rows(corpus_pipeline.one_of_similar(spark, one, sf0001)) == rows(one)
    # One source is taken as often as it is there.
    same = odd_documents.withColumn("source", F.lit("s"))
    assert rows(corpus_pipeline.mixed_sources(spark, same, sf0001)) == every
    tokens = corpus_pipeline.encoded(spark, odd_documents, sf0001)
    assert Counter(r["doc_id"] for r in tokens.collect()) == Counter(r[0] for r in odd_rows)
