"""Near-duplicate detection: banded MinHash candidates, screened by odd sketches and confirmed on full shingle sets.

1. Every text becomes its set of word shingles, and that a MinHash signature, band keys and an odd sketch: a bitmap in
   which each MinHash sample flips one bit. Texts with the same set form a class and go on as one.
2. Classes that share a band key are candidates. The XOR population count of two odd sketches estimates their
   similarity; estimates well below the threshold end there. What is left falls into coarse groups.
3. Within a coarse group, full sets are compared until every link that could join two clusters has been tested.

Joins of tables that grow with the documents are merge joins by hint: their size is guessed from compressed files before
arrays are exploded, so Spark would take some for small and gather them whole in the driver to broadcast them.

Nothing expands a group into pairs: steps 2 and 3 return spanning links. A coarse group of many different texts is
tested in blocks, first all against one block, then only what that left apart against the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp.llm.batches import binary_rows, key_groups
from foglamp.llm.shingles import mixed, row_blocks, shingle_sets
from foglamp.operators.graph import components
from foglamp.sources.publish import written

SIMILAR_PERCENT = 75
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Estimates have a standard error of about 0.05 at the threshold, so a real link is screened out about once in 10^8.
LEAST_ESTIMATE = 0.45
BUCKET_MEMBERS = 1024
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 2_000_000
FILTER_BITS = 1 << 26

_DRAWS = np.random.default_rng(20).integers(1, 1 << 63, (2, SAMPLES), dtype=np.uint64)
_MULTIPLY, _FLIP = _DRAWS[0] * np.uint64(2) + np.uint64(1), _DRAWS[1]
_POSITION = np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SAMPLES minima for each nonempty set."""
    at = np.cumsum([0, *map(len, sets)])[:-1]
    values = np.concatenate(sets)
    out = np.empty((len(sets), SAMPLES), dtype=np.uint64)
    for k in range(SAMPLES):
        out[:, k] = np.minimum.reduceat((values ^ _FLIP[k]) * _MULTIPLY[k], at)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps, as SKETCH_BITS / 64 integers a row, in which each sample flips the bit that it hashes to."""
    bits = (mixed(samples ^ _POSITION) % np.uint64(SKETCH_BITS)).astype(np.int64)
    count = np.zeros((len(samples), SKETCH_BITS), dtype=np.uint8)
    np.add.at(count, (np.arange(len(samples))[:, None], bits), 1)
    return np.packbits(count & 1, axis=1).view(np.uint64)


def estimated_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one odd sketch to each of others, from the number of bits in which they differ."""
    apart = np.bitwise_count(sketch ^ others).sum(axis=1)
    left = np.maximum(1 - 2 * apart / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(left)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "digest", "bands", "sketch"]
    for batch in batches:
        for part in row_blocks(batch, "text"):
            sets = list(shingle_sets(part.column("text")))
            n = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(n)
            bands, sketches, digests = [None] * len(sets), [None] * len(sets), [None] * len(sets)
            if len(full):
                samples = minhashes([sets[i] for i in full])
                keys = np.zeros((len(full), BANDS), dtype=np.uint64)
                for r in range(ROWS):
                    keys = mixed(keys + samples[:, r::ROWS])
                keys = mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                odd = odd_sketches(samples)
                for i, key, sketch in zip(full, keys, odd):
                    s = sets[i]
                    bands[i], sketches[i] = key, sketch.tobytes()
                    digests[i] = np.array([s.sum(dtype=np.uint64), (s * mixed(s)).sum(dtype=np.uint64)]).tobytes()
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(n), pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], names)


def _screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that span what is similar by estimate within each bucket."""
    links: list[tuple[int, int]] = []
    for group in key_groups(batches, "bucket"):
        ids = group.column("node").to_numpy()
        sketches = np.stack(binary_rows(group.column("sketch"), np.uint64))
        links += _spanning(ids, lambda i, rest: estimated_similarity(sketches[i], sketches[rest]) >= LEAST_ESTIMATE)
        if len(links) > 50_000:
            yield _pairs(links)
            links = []
    yield _pairs(links)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that span what is similar by full shingle sets within each group of texts."""
    for group in key_groups(batches, "task"):
        sets = binary_rows(group.column("shingles"), np.uint64)
        sizes = np.array([len(s) for s in sets])
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)

        def similar(i: int, rest: np.ndarray) -> np.ndarray:
            mine = sets[i]
            if len(rest) < 8:
                both = np.array([np.intersect1d(mine, sets[j], assume_unique=True).size for j in rest])
            else:
                place = np.minimum(np.searchsorted(mine, values), len(mine) - 1)
                both = np.bincount(owner[mine[place] == values], minlength=len(sets))[rest]
            return 100 * both >= SIMILAR_PERCENT * (sizes[i] + sizes[rest] - both)

        yield _pairs(_spanning(group.column("node").to_numpy(), similar))


def _spanning(ids: np.ndarray, similar) -> list[tuple[int, int]]:
    """Links of a spanning forest: from each text reached, search only among the texts not reached yet."""
    links, rest, reached = [], np.arange(len(ids)), []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        i = reached.pop()
        if len(rest):
            near = similar(i, rest)
            links += [(int(ids[i]), int(ids[j])) for j in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_blocks(batch, "text"):
            sets = [s.tobytes() for s in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["node", "shingles"])


def only_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of docs whose doc_id is in ids, and a few others.

    A bitmap of fixed size, FILTER_BITS, goes to every executor, so texts that no later join needs are not shuffled.
    With very many ids it passes more rows, never fewer.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    maps = ids.select(F.col(ids.columns[0]).cast("long").alias("doc_id")).select(slot.alias("s")).groupBy(
        F.expr("bitmap_bucket_number(s)").alias("part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(s))").alias("map"))
    marked = docs.withColumn("_slot", slot).withColumn("_part", F.expr("bitmap_bucket_number(_slot)"))
    byte = F.expr("cast(conv(hex(substring(map, cast(bitmap_bit_position(_slot) div 8 as int) + 1, 1)), 16, 10) as int)")
    held = F.expr("cast(bitmap_bit_position(_slot) % 8 as int)")
    return marked.join(F.broadcast(maps), marked["_part"] == maps["part"]).where(
        F.call_function("shiftright", byte, held).bitwiseAND(1) == 1).select(docs.columns)


def _candidates(classes: DataFrame) -> DataFrame:
    """(node, component): coarse groups of classes that share band keys and are similar by estimate."""
    keys = classes.select("node", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members"), F.min("node").alias("first")).where("members > 1")
    members = written(keys.join(shared.hint("merge"), "bucket"))
    small = members.where(F.col("members") <= BUCKET_MEMBERS).select("bucket", "node").join(
        classes.select("node", "sketch").hint("merge"), "node")
    links = small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_screened, "a long, b long")
    # A very large bucket is one coarse group as it is; the comparison of full sets takes it apart.
    large = members.where(F.col("members") > BUCKET_MEMBERS).select(F.col("node").alias("a"), F.col("first").alias("b"))
    return components(links.union(large))


def _links(tasks: DataFrame, sets: DataFrame) -> DataFrame:
    rows = tasks.join(sets.hint("merge"), "node").select("task", "node", "shingles")
    return written(rows.repartition("task").sortWithinPartitions("task").mapInArrow(_confirmed, "a long, b long"))


def _confirmed_links(groups: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): links on full sets that connect all that is linked within the coarse groups."""
    sets = written(only_listed(docs, groups.select("node")).mapInArrow(_sets, "node long, shingles binary"))
    sizes = groups.join(classes.select("node", "n_shingles").hint("merge"), "node")
    blocks = sizes.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = written(groups.join(blocks.hint("merge"), "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    task = lambda *parts: F.xxhash64("component", *parts).alias("task")
    # The first block meets every block.
    meets = F.when(F.col("block") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = _links(placed.select("node", "component", F.explode(meets).alias("other")).select("node", task("other")), sets)
    wide = placed.where("blocks > 1")
    if wide.isEmpty():
        return links
    # In groups of several blocks, texts outside the largest cluster so far meet every block.
    found = wide.join(components(links).withColumnRenamed("component", "cluster").hint("merge"), "node", "left").withColumn(
        "cluster", F.coalesce("cluster", "node"))
    largest = found.groupBy("component", "cluster").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max(F.struct("n", "cluster")).alias("top"), F.sum("n").alias("all"))
    state = written(found.join(largest, "component").withColumn("apart", F.col("cluster") != F.col("top.cluster")).withColumn(
        "parts", F.ceil((F.col("all") - F.col("top.n")) / BLOCK_TEXTS)).where("parts > 0"))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    moves = state.select("node", "component", "block", every("parts").alias("part")).union(
        state.where("apart").select("node", "component", every("blocks").alias("block"), part.alias("part")))
    return links.union(_links(moves.select("node", task("block", "part", F.lit("rest"))).distinct(), sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Cluster documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Takes doc_id and text, ignores other columns and returns one row per document: doc_id, n_shingles, component_id
    (the smallest doc_id reachable over links) and kept (the document is its component's smallest). A null, empty or
    blank text has no shingles and is linked with nothing. A text of under five words is one shingle. Rows that repeat
    a doc_id count as linked with each other; a row without doc_id is never linked, has no component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = written(docs.mapInArrow(
        _signed, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"))
    classes = written(signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")))
    links = _confirmed_links(_candidates(classes), classes, docs)
    clusters = classes.select("digest", "node").join(components(links).hint("merge"), "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(clusters.hint("merge"), "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate clusters of all documents of a corpus folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
