"""A filter of 64-bit keys with a fixed size, so that it can be sent to every task.

It lets every key pass that is in it, and a few others. The more keys it holds,
the more others pass: whoever uses it saves work with it and decides exactly
later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.words import signed

BITS = 27
HASHES = 4


def _positions(keys: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield (keys * np.uint64(0x9E3779B97F4A7C15 + 2 * i)) >> np.uint64(64 - BITS)


def filter_of(keys: DataFrame) -> np.ndarray:
    """The filter of the keys in the only column of ``keys``, put together by Spark."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(list(_positions(batch[0].to_numpy().view(np.uint64))))
            yield pa.RecordBatch.from_arrays([signed(at >> np.uint64(6)), signed(np.uint64(1) << (at & np.uint64(63)))], ["word", "bits"])

    found = keys.mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    passed = np.ones(len(keys), dtype=bool)
    for at in _positions(keys):
        passed &= (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return passed
