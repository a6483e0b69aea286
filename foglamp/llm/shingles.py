"""Word shingles of whole batches of texts as 64-bit hashes, computed with numpy on Arrow's text buffers.

Words are runs of characters other than space, tab and the line separators U+000A to U+000D, with A-Z lower-cased.
A document's set holds its distinct shingles of five words; with one to four words, the whole sequence is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                    0x589965CC75374CC3], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; distinct inputs stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n + 1 offsets of its rows; a null row is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in reading order, and the n + 1 offsets of each row's words.

    A word's hash is a polynomial in its bytes, read off prefix sums, so no loop runs over words. The buffer is taken
    in blocks that end at a white space or a row's end, which bounds memory for texts of any length.
    """
    size = len(data)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    opens = np.zeros(size + 1, dtype=bool)
    opens[offsets] = True
    begin = ~space & np.concatenate(([True], space[:-1]))[:size] | (~space & opens[:size])
    final = ~space & (np.concatenate((space[1:], [True]))[:size] | opens[1:])
    starts, ends = np.flatnonzero(begin), np.flatnonzero(final) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    forward = backward = np.zeros(0, dtype=np.uint64)
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        high = ends[j - 1]
        if high - low > len(forward):
            forward, backward = _powers(_BASE, high - low), _powers(_INVERSE, high - low)
        part = data[low:high]
        part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * forward[:high - low], dtype=np.uint64)))
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = mixed((sums[b] - sums[a]) * backward[a])
        i = j
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row, empty without words."""
    words, at = word_hashes(*text_buffer(column))
    n = len(words)
    whole = np.zeros(max(0, n - WIDTH + 1), dtype=np.uint64)
    for k in range(WIDTH if len(whole) else 0):
        whole += words[k:k + len(whole)] * _PLACES[k]
    whole = mixed(whole)
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= WIDTH:
            yield np.unique(whole[a:b - WIDTH + 1])
        elif b > a:
            yield mixed(np.array([(words[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def row_blocks(batch: pa.RecordBatch, column: str, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about most_bytes together, one row at least."""
    sizes = np.diff(text_buffer(batch.column(column))[1])
    block = np.cumsum(sizes) // most_bytes
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(sizes)]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
