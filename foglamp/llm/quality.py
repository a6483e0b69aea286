"""Document quality: a text classifier whose evidence is combined with what a site's other documents look like.

The classifier reads surface features of the whole text. Its mean probabilities by host, and by path within the host,
give the prior odds for a document there (hierarchical empirical Bayes): a site with few documents is drawn towards its
parent, a site with many speaks for itself. How strongly is estimated from how much sites really differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp.llm.fitting import logistic, sigmoid
from foglamp.llm.shingles import row_blocks, text_buffer, word_hashes
from foglamp.sources.publish import written

#: Most labelled texts of each class that training reads.
TRAIN_TEXTS = 5000
#: A document is rejected below this probability of good quality.
LEAST_QUALITY = 0.5

_KINDS = np.zeros(256, dtype=np.int8)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[33:48] = _KINDS[58:65] = _KINDS[91:97] = _KINDS[123:127] = 3
for _c in b".,;:'\"-?()":
    _KINDS[_c] = 0


def text_features(column: pa.Array) -> np.ndarray:
    """Shares of capitals, digits and unusual punctuation, share of repeated words, mean word length and log of size."""
    data, offsets = text_buffer(column)
    words, at = word_hashes(data, offsets)
    size = np.maximum(np.diff(offsets), 1)
    kinds = _KINDS[data]
    out = []
    for kind in (1, 2, 3):
        sums = np.concatenate(([0], np.cumsum(kinds == kind)))
        share = (sums[offsets[1:]] - sums[offsets[:-1]]) / size
        out += [np.minimum(share * 5, 1), share]
    count = np.diff(at)
    order = np.lexsort((words, np.repeat(np.arange(len(count)), count)))
    fresh = np.ones(len(words), dtype=bool)
    fresh[1:] = words[order][1:] != words[order][:-1]
    fresh[at[:-1][count > 0]] = True
    sums = np.concatenate(([0], np.cumsum(fresh)))
    distinct = sums[at[1:]] - sums[at[:-1]]
    # Long clean texts repeat words as well, so compare with a text that draws from a usual vocabulary.
    expected = np.maximum(count, 1) ** 0.85
    out += [np.minimum(distinct / expected, 1.5), np.minimum(size / np.maximum(count, 1), 30) / 10, np.log1p(count) / 5]
    return np.column_stack(out)


def _with_features(docs: DataFrame, kept: list[str], apply, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                values = apply(text_features(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *map(pa.array, values)], [*kept, *map(str, range(len(values)))])

    return docs.select(*kept, "text").mapInArrow(run, schema)


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the text classifier from texts (doc_id, text) and labels (doc_id, quality 0 or 1, null ignored).

    Reads up to TRAIN_TEXTS texts of each class, the same ones in every run.
    """
    ranked = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double")).orderBy(
        F.xxhash64("doc_id"), "doc_id")
    sample = ranked.where("quality = 1").limit(TRAIN_TEXTS).union(ranked.where("quality = 0").limit(TRAIN_TEXTS))
    names = [f"f{k}" for k in range(text_features(pa.array([""])).shape[1])]
    rows = _with_features(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), ["quality"], lambda x: x.T,
                          "quality double, " + ", ".join(f"{n} double" for n in names)).toPandas().to_numpy()
    if not len(rows):
        return np.zeros(len(names) + 1)
    weights = logistic(rows[:, 1:], rows[:, 0], ridge=0.01)
    # The sample holds both classes alike; the intercept goes back to their shares among all labels.
    good, all_labels = labels.agg(F.sum("quality"), F.count("quality")).first()
    seen = rows[:, 0].sum()
    weights[-1] += np.log((good + 0.5) / (all_labels - good + 0.5)) - np.log((seen + 0.5) / (len(rows) - seen + 0.5))
    return weights


def _shrunk(level: DataFrame, keys: list[str], parent: Column) -> DataFrame:
    """Adds rate: each site's mean, drawn to its parent's with the strength that the spread of sites supports."""
    gap = F.col("mean") - parent
    noise = parent * (1 - parent)
    moments = level.agg(F.sum(F.col("n") * gap * gap).alias("between"), F.sum(noise).alias("within"),
                        F.sum("n").alias("all"), F.count("*").alias("sites")).first()
    spread = max(((moments["between"] or 0) - (moments["within"] or 0)) / max(moments["all"] or 1, 1), 1e-6)
    strength = F.greatest(noise / spread, F.lit(1.0))
    return level.select(*keys, "n", "mean", strength.alias("strength"),
                        ((F.col("n") * F.col("mean") + strength * parent) / (F.col("n") + strength)).alias("rate"))


def _without_own(n: Column, mean: Column, own: Column, strength: Column, parent: Column) -> Column:
    """The rate of a site's other documents, drawn to ``parent``."""
    return (n * mean - own + strength * parent) / (n - 1 + strength)


def _log_odds(p: Column) -> Column:
    held = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(held / (1 - held))


def quality_scores(docs: DataFrame, weights: np.ndarray, host: str, path: str) -> DataFrame:
    """doc_id, text_quality, site_quality and quality (0 to 1) of every row, from its whole text and its site.

    ``host`` and ``path`` name the columns of the two site levels; a null there is a site of its own. Null and empty
    texts are scored by their features, all zero. Repeated rows count as often as they occur. ``site_quality`` is the rate
    of the other documents there, so a document's own text counts once.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("\u0000")).alias("host"),
                       F.coalesce(F.col(path).cast("string"), F.lit("\u0000")).alias("path"), F.col("text").cast("string").alias("text"))
    texts = written(_with_features(rows, ["doc_id", "host", "path"], lambda x: [sigmoid(x @ weights[:-1] + weights[-1])],
                                   "doc_id long, host string, path string, text_quality double"))
    paths = written(texts.groupBy("host", "path").agg(F.count("*").alias("n"), F.avg("text_quality").alias("mean")))
    hosts = paths.groupBy("host").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.sum("n").alias("n"))
    overall = paths.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0] or 0.5
    host_rates = _shrunk(hosts, ["host"], F.lit(overall)).select(
        "host", F.col("n").alias("host_n"), F.col("mean").alias("host_mean"), F.col("strength").alias("host_strength"), F.col("rate").alias("parent"))
    sites = _shrunk(paths.join(host_rates, "host"), ["host", "path", "host_n", "host_mean", "host_strength"], F.col("parent"))
    own = F.col("text_quality")
    parent = _without_own(F.col("host_n"), F.col("host_mean"), own, F.col("host_strength"), F.lit(overall))
    rated = texts.join(sites, ["host", "path"]).withColumn("site_quality", _without_own(F.col("n"), F.col("mean"), own, F.col("strength"), parent))
    odds = _log_odds(own) + _log_odds(F.col("site_quality")) - F.lit(float(np.log(overall / max(1 - overall, 1e-4))))
    return rated.select("doc_id", "text_quality", "site_quality", (1 / (1 + F.exp(-odds))).alias("quality"))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, with their source as host and the language within it as path, and whether to keep them."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return quality_scores(docs, fit(docs, labels), "source", "lang").withColumn("kept", F.col("quality") >= LEAST_QUALITY)
