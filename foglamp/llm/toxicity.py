"""Toxicity scores from a support vector machine with a gap-weighted subsequence kernel.

Two words are alike when they share three or four characters in the same order, near each other but not
necessarily adjacent; a wider span counts less. An insult with an inserted, dropped or swapped character keeps most of
these subsequences, and so do words built on an insulting stem.

Training approximates the kernel by landmark words (Nyström). The machine is then a weighted sum of kernels with the
landmarks, which equals one weight for each subsequence. So scoring a text takes a few table look-ups for each character,
whatever the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp.llm.fitting import logistic, sigmoid, squared_hinge
from foglamp.llm.shingles import row_blocks, text_buffer

#: Most labelled texts of each class that training reads, and most insulting words that it fits to.
TRAIN_TEXTS, TRAIN_WORDS, LANDMARKS = 4000, 3000, 400
DECAY = 0.7
#: Places of the second and later characters of a subsequence, within a span of five characters.
PLACES = [p for n in (2, 3) for p in combinations((1, 2, 3, 4), n)]
SYMBOLS, PUNCTUATION, FEATURES = 64, 33, 1 << 20


@dataclass
class ToxicityModel:
    features: np.ndarray
    bias: float
    text_weights: np.ndarray


def _symbol_table() -> np.ndarray:
    """0 for white space, A-Z as a-z, one class each for digits and punctuation, bytes of other letters by their low bits."""
    table = np.full(256, PUNCTUATION, dtype=np.int32)
    table[:33] = 0
    table[48:58] = 62
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:] = np.arange(128) % 28 + 34
    return table


_SYMBOLS = _symbol_table()


def _subsequences(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each choice of places: the feature that starts at each character, whether it lies in one word, and its weight.

    The white space before a word counts as its first character, so beginnings of words are features as well.
    """
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(4, np.int32)])
    inside, within = np.ones(n, dtype=bool), {}
    for k in range(1, 5):
        inside = inside & (padded[k:n + k] > 0)
        within[k] = inside
    for places in PLACES:
        code = padded[:n].astype(np.int64)
        for k in places:
            code = code * SYMBOLS + padded[k:n + k]
        if len(places) == 3:
            code = SYMBOLS ** 3 + code * 2654435761 % (FEATURES - SYMBOLS ** 3)
        yield code, within[places[-1]], DECAY ** (places[-1] - len(places))


def _word_scores(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """The machine's margin for every word, and the n + 1 offsets of each row's words."""
    empty, line = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    data, offsets = text_buffer(pc.binary_join_element_wise(empty, column.cast(pa.large_string()).fill_null(""), line))
    symbols = _SYMBOLS[data]
    # Punctuation goes, so a word that it interrupts is read as one.
    solid = symbols != PUNCTUATION
    symbols, offsets = symbols[solid], np.concatenate(([0], np.cumsum(solid)))[offsets]
    starts = np.flatnonzero((symbols[:-1] == 0) & (symbols[1:] > 0))
    if not len(starts):
        return np.zeros(0), np.zeros(len(offsets), dtype=np.int64)
    value, norm = np.zeros(len(symbols), np.float32), np.zeros(len(symbols), np.float32)
    for code, within, weight in _subsequences(symbols):
        value += np.where(within, model.features[code], np.float32(0)) * np.float32(weight)
        norm += within * np.float32(weight * weight)
    value, norm = np.add.reduceat(value, starts), np.add.reduceat(norm, starts)
    return value / np.sqrt(np.maximum(norm, 1)) + model.bias, np.searchsorted(starts, offsets)


def text_features(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """For each text: its largest margin, how many words exceed each of some margins, and how many words there are."""
    scores, at = _word_scores(column, model)
    out = np.zeros((len(column), 5))
    full = np.flatnonzero(np.diff(at))
    if len(full):
        out[full, 0] = np.clip(np.maximum.reduceat(scores, at[full]), -1.5, 1.5) + 1.5
        for k, least in enumerate((0.0, 0.5, 0.85), 1):
            out[full, k] = np.log1p(np.add.reduceat((scores > least).astype(np.float64), at[full]))
        out[full, 4] = np.log1p(np.diff(at)[full]) / 5
    return out


def _word_machine(words: pd.DataFrame) -> tuple[np.ndarray, float]:
    """Weight of each feature and the bias, from words with a toxic flag and a weight."""
    rows = []
    for word in words["word"]:
        symbols = _SYMBOLS[np.frombuffer(f" {word}".encode(), dtype=np.uint8)]
        found = [(code[w], np.full(w.sum(), weight)) for code, w, weight in _subsequences(symbols)]
        index, weight = (np.concatenate(x) for x in zip(*found))
        rows.append((index, weight / np.sqrt(max((weight ** 2).sum(), 1))))
    insults, usual = (np.flatnonzero(words["toxic"] == k) for k in (True, False))
    picked = np.concatenate([insults[:LANDMARKS // 2], usual[::max(1, 2 * len(usual) // LANDMARKS)]])
    used = np.unique(np.concatenate([rows[i][0] for i in picked]))
    column = np.full(FEATURES, len(used))
    column[used] = np.arange(len(used))
    tables = np.zeros((len(picked), len(used) + 1), dtype=np.float32)
    for j, i in enumerate(picked):
        np.add.at(tables[j], column[rows[i][0]], rows[i][1])
    kernel = np.stack([tables[:, column[index]] @ weight for index, weight in rows])
    values, vectors = np.linalg.eigh(kernel[picked] + 1e-3 * np.eye(len(picked)))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    w = squared_hinge(kernel @ root, np.where(words["toxic"], 1.0, -1.0), words["weight"].to_numpy())
    features = np.zeros(FEATURES, dtype=np.float32)
    features[used] = ((root @ w[:-1]) @ tables)[:-1]
    return features, float(w[-1])


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from texts (doc_id, text) and their labels (doc_id, toxic 0 or 1; null labels are ignored).

    Reads up to TRAIN_TEXTS texts of each class, the same ones in every run. Words that occur far more often in toxic
    texts stand for insults, common words of clean texts for the rest. Without both classes every score is the
    smoothed share of toxic labels.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    ranked = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = ranked.where("toxic = 1").limit(TRAIN_TEXTS).union(ranked.where("toxic = 0").limit(TRAIN_TEXTS))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counts = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    model = ToxicityModel(np.zeros(FEATURES, np.float32), 0.0, np.zeros(6))
    if not toxic or not clean:
        model.text_weights[-1] = np.log((toxic + 0.5) / (clean + 0.5))
        return model
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    seen = words.where("length(word) between 3 and 40").groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    ratio = F.log((F.col("t") + 0.3) / (toxic + 0.6)) - F.log((F.col("c") + 0.3) / (clean + 0.6))
    scored = seen.withColumn("ratio", ratio).withColumn("rank", F.col("ratio") * F.sqrt("t"))
    insults = scored.where((F.col("ratio") > 1.5) & (F.col("rank") > 5)).orderBy(F.desc("rank"), "word").limit(TRAIN_WORDS)
    usual = scored.where((F.col("c") >= 1) & (F.col("ratio") < 0.5))
    others = usual.orderBy(F.desc("c"), "word").limit(TRAIN_WORDS).union(
        usual.orderBy(F.xxhash64("word")).limit(3 * TRAIN_WORDS)).distinct()
    table = insults.select("word", F.lit(True).alias("toxic"), F.sqrt("t").alias("weight")).union(
        others.select("word", F.lit(False), F.lit(1.0))).toPandas()
    if table["toxic"].nunique() == 2:
        table.loc[table["toxic"], "weight"] *= (~table["toxic"]).sum() / table.loc[table["toxic"], "weight"].sum()
        model.features, model.bias = _word_machine(table)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                x = text_features(part.column("text"), model)
                yield pa.RecordBatch.from_arrays([part.column("toxic").cast(pa.float64()), *map(pa.array, x.T)], list("yabcde"))

    rows = texts.mapInArrow(features, "y double, a double, b double, c double, d double, e double").toPandas().to_numpy()
    model.text_weights = logistic(rows[:, 1:], rows[:, 0], ridge=0.1)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; null, empty and blank texts get the score of a text without hits.

    Other columns are ignored, repeated rows are scored alike.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                x = text_features(part.column("text"), model)
                result = sigmoid(x @ model.text_weights[:-1] + model.text_weights[-1])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(result)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scored, "doc_id long, score double")


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the ids, by checksum, is held out from training."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score(docs, fit(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
