"""Toxicity and quality on texts held out from training, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foglamp.llm import quality, toxicity


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_toxicity_of_held_out_texts(spark, corpus):
    docs, labels = corpus
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    rows = toxicity.score(docs, model).join(labels.where(held_out), "doc_id").select("score", "toxic").collect()
    found = sum(r["score"] >= 0.5 for r in rows if r["toxic"])
    wrong = sum(r["score"] >= 0.5 for r in rows if not r["toxic"])
    assert found >= 0.75 * sum(r["toxic"] for r in rows) and wrong <= 0.03 * len(rows)
    # Made-up lines: an insult with a character put in scores far above the same line without one.
    lines = [(1, "you are an idi.ot and a lo-ser"), (2, "you are in the hand of the other")]
    got = dict(map(tuple, toxicity.score(spark.createDataFrame(lines, "doc_id long, text string"), model).collect()))
    assert got[1] > 0.5 > got[2]


def test_quality_and_site_levels(spark, corpus):
    docs, labels = corpus
    half = F.xxhash64("doc_id") % 2 == 0
    weights = quality.fit(docs, labels.where(half))
    scores = quality.quality_scores(docs, weights, "source", "lang")
    assert scores.count() == docs.count()
    rows = scores.join(labels.where(~half).withColumnRenamed("quality", "label"), "doc_id").select("quality", "label").collect()
    assert sum((r["quality"] >= 0.5) == bool(r["label"]) for r in rows) >= 0.98 * len(rows)


def test_small_sites_are_drawn_to_their_parent(spark):
    sites = spark.createDataFrame([("many", 10_000, 0.1), ("few", 2, 0.1), ("other", 10_000, 0.9)], "host string, n long, mean double")
    rates = {r["host"]: r["rate"] for r in quality._shrunk(sites, ["host"], F.lit(0.5)).collect()}
    assert rates["many"] < 0.11 and rates["many"] < rates["few"] < 0.5


def test_posterior_equals_plain_formulas(spark):
    """Every document is judged by its own text and by the others of its path and host."""
    draw = np.random.default_rng(1)
    rows = [(k, " ".join(draw.choice(["word", "WORD", "12", "x;#"], 9)), f"h{int(draw.integers(4)) ** 2 % 5}", f"p{int(draw.integers(3))}") for k in range(120)]
    weights = np.array([0.0, -3.0, 0.0, 2.0, 0.0, -9.0, 1.0, 0.0, 0.0, -0.4])
    docs = spark.createDataFrame(rows + [(900, "lone", "lone", "lone")], "doc_id long, text string, host string, path string")
    got = quality.quality_scores(docs, weights, "host", "path").toPandas().merge(docs.toPandas(), on="doc_id")
    p = got.text_quality
    overall = p.mean()

    def strengths(groups, parents):
        n, mean = groups.size(), groups.mean()
        noise = parents * (1 - parents)
        spread = max(((n * (mean - parents) ** 2).sum() - noise.sum()) / n.sum(), 1e-6)
        return n, mean, (noise / spread).clip(lower=1.0)

    hosts, paths = p.groupby(got.host), p.groupby([got.host, got.path])
    n, mean, strength = strengths(hosts, hosts.mean() * 0 + overall)
    drawn = (n * mean + strength * overall) / (n + strength)
    pn, pmean, pstrength = strengths(paths, paths.mean() * 0 + drawn.reindex(paths.mean().index.get_level_values(0)).to_numpy())
    for row in got.itertuples():
        h, site = row.host, (row.host, row.path)
        others = (n[h] * mean[h] - row.text_quality + strength[h] * overall) / (n[h] - 1 + strength[h])
        rate = (pn[site] * pmean[site] - row.text_quality + pstrength[site] * others) / (pn[site] - 1 + pstrength[site])
        assert row.site_quality == pytest.approx(rate)
        odds = row.text_quality / (1 - row.text_quality) * rate / (1 - rate) / (overall / (1 - overall))
        assert row.quality == pytest.approx(odds / (1 + odds))


def test_odd_rows(spark, odd_documents, odd_rows, no_documents):
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, None), (5, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        assert toxicity.score(odd_documents, toxicity.fit(odd_documents, known)).where("score between 0 and 1").count() == len(odd_rows)
        weights = quality.fit(odd_documents, known)
        got = quality.quality_scores(odd_documents, weights, "source", "lang")
        assert got.where("quality between 0 and 1").count() == len(odd_rows)
    assert toxicity.score(no_documents, toxicity.fit(no_documents, labels)).count() == 0
    assert quality.quality_scores(no_documents, quality.fit(no_documents, labels), "source", "lang").count() == 0
