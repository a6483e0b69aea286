"""Merkle tree fingerprints of documents.

The leaves are short pieces of sentences, their parents the paragraphs (lines), then the sections (between blank lines),
then the document. A node's hash covers its children's, so equal roots mean equal texts, and where two trees differ,
only branches with different hashes need a closer look. The fingerprint is the tree as text: the root's hash, then a
short hash of every leaf, with ``/`` between sections and ``,`` between paragraphs.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foglamp.llm.shingles import row_blocks

#: A leaf ends with its sentence, or after so many characters at a word's end.
LEAF_CHARS = 48
LEAF_HEX = 6
#: Stands for a missing doc_id while rows are sorted.
NO_ID = -(1 << 63)
#: Matches follow each other without a gap, so the leaves hold the whole paragraph.
_LEAF = re.compile(r"(?s)[^.!?]{1,%d}[^.!?\s]{0,32}(?:[.!?]+\s*|\s+)?|[.!?]+\s*" % LEAF_CHARS)


def _hash(data: bytes) -> str:
    return hashlib.blake2b(data, digest_size=16).hexdigest()


def fingerprint(text: str) -> str:
    sections = []
    roots = []
    for section in text.split("\n\n"):
        paragraphs = [[_hash(leaf.encode()) for leaf in _LEAF.findall(p)] for p in section.split("\n")]
        roots.append(_hash("".join(_hash("".join(p).encode()) for p in paragraphs).encode()))
        sections.append(",".join("".join(leaf[:LEAF_HEX] for leaf in p) for p in paragraphs))
    return f"{_hash(''.join(roots).encode())}:{'/'.join(sections)}"


def _leaves(print_: str) -> list[str]:
    joined = print_.partition(":")[2].replace(",", "").replace("/", "")
    return [joined[i:i + LEAF_HEX] for i in range(0, len(joined), LEAF_HEX)]


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common, 1 for equal texts."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = _leaves(a), _leaves(b)
    return 2 * (Counter(x) & Counter(y)).total() / max(len(x) + len(y), 1)


def _branches(print_: str) -> tuple[list[str], list[tuple[int, int]]]:
    """The hashes of every paragraph, the first of a section marked, and where each paragraph stands."""
    found = [(("/" if i and not j else "") + paragraph, (i, j)) for i, section in enumerate(print_.partition(":")[2].split("/"))
             for j, paragraph in enumerate(section.split(","))]
    return [f[0] for f in found], [f[1] for f in found]


def differences(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) of the second text for every place where two fingerprints differ.

    Branches are aligned, so paragraphs that were inserted, deleted or changed next to each other are one difference,
    and what follows them is none. One at the very end is reported at the last paragraph.
    """
    if a[:32] == b[:32]:
        return []
    (old, _), (new, places) = _branches(a), _branches(b)
    changes = SequenceMatcher(None, old, new, autojunk=False).get_opcodes()
    return [places[min(at, len(places) - 1)] for kind, _, _, at, _ in changes if kind != "equal"]


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _placed(bounds: np.ndarray):
    """Each document with the range of ids that it belongs to; one that ends a range also closes the range above it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for part in row_blocks(batch, "text"):
                ids = part.column("doc_id").to_numpy()
                texts = [pack(x or b"") for x in part.column("text").cast(pa.binary()).to_pylist()]
                own = np.searchsorted(bounds, ids)
                ends = np.flatnonzero(ids == bounds[np.minimum(own, len(bounds) - 1)])
                rows = np.concatenate((np.arange(len(ids)), ends))
                place = np.concatenate((own, (own[ends] + 1) % len(bounds))).astype(np.int32)
                guest = np.arange(len(rows)) >= len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), pa.array(guest), part.column("doc_id").take(pa.array(rows)), pa.array([texts[i] for i in rows], pa.binary())],
                    ["place", "guest", "doc_id", "text"])
    return run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of documents in order, each compared with its edited text and with the next document."""
    unpack = zstandard.ZstdDecompressor().decompress
    out: list[tuple] = []
    last = None
    for batch in batches:
        for place, guest, doc_id, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if guest and (last is None or last[0] != place):
                continue
            text = unpack(packed).decode()
            mine = fingerprint(text)
            if last is not None and last[0] == place:
                _, before, theirs, previous = last
                changed = edited(previous, text)
                after = fingerprint(changed)
                out.append((before, len(previous), hashlib.sha256(changed.encode()).hexdigest(), theirs, after,
                            likeness(theirs, after), likeness(theirs, mine)))
            last = None if guest else (place, doc_id, mine, text)
            if len(out) >= 500:
                yield _rows(out)
                out = []
    yield _rows(out)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and how well they recognise an edit.

    Each document is compared with a copy whose second half comes from the next document, by descending doc_id (after the
    last, the first), and with that next document itself. Null texts count as empty. Rows without doc_id come last, rows
    that repeat one follow each other in any order.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / ranges for i in range(ranges)]
    found = rows.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or [0]
    bounds = np.unique(np.array(found, dtype=np.int64))
    placed = rows.mapInArrow(_placed(bounds), "place int, guest boolean, doc_id long, text binary")
    return placed.repartitionById(len(bounds), F.col("place")).sortWithinPartitions(
        "place", "guest", F.desc("doc_id")).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                   "near_edited double, near_next double").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def corpus_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents with the edit report."""
    return edit_report(spark.read.parquet(f"{folder}/documents.parquet"))
