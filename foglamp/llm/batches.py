"""Helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Runs of equal keys in a sorted stream of batches, each run as one batch. Holds one batch and one run at most."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)
        held = batch.slice(cuts[-1]) if batch.num_rows else None
    if held is not None:
        yield held


def binary_rows(column: pa.Array, dtype: type) -> list[np.ndarray]:
    """Each binary value as a numpy array."""
    return [np.frombuffer(x.as_buffer(), dtype=dtype) for x in column]
