"""Finds benchmark items inside documents, however long the documents are.

An item and a long document have almost no Jaccard similarity, so items are
partitioned by size, and documents are searched in overlapping windows of twice
the partition's item size: a window that holds an item resembles it well enough
for MinHash. One pass computes the minima of the smallest windows, larger ones
combine them. Windows that share a minimum with an item make the document a
candidate, and the exact share of the item's shingles found anywhere in the
document decides. Items of very few shingles resemble no window well enough;
any document with one of their shingles is a candidate.

Documents send on only what passes two filters of fixed size, built from the
items' minima and shingles; all joins run on these few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.staging import staged
from panelwright.llm.words import mix, shingle_hashes, signed, span_hashes, text_blocks, word_spans

#: Minima per window; at the least similarity of a window (0.17) all but one in 200,000 items are found.
MINIMA = 64
FILTER_BITS = 26
#: Items of up to this many shingles share the smallest windows.
SMALLEST = 8
#: Items of up to this many distinct shingles are looked up by the shingles themselves.
FEW = 3
#: Stands for a level in the keys of such shingles; no text is long enough to reach it.
_FEW_LEVEL = 63

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def _ordered(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_blocks(texts):
        starts, ends, own = word_spans(data, offsets)
        yield first, *shingle_hashes(span_hashes(data, starts, ends), own, size)


def _keys(minima: np.ndarray, level: int, which: int) -> np.ndarray:
    return mix(minima ^ mix(np.array([level * MINIMA + which], dtype=np.uint64)))


def _item_rows(size: int):
    """Per item its distinct shingles (kind 0) and the keys of its minima, or of its few shingles (kind 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, own in _ordered(batch["text"], size):
                for row in range(len(own) - 1):
                    shingles = np.unique(hashes[own[row]:own[row + 1]])
                    if not len(shingles):
                        continue
                    level = max(0, int(own[row + 1] - own[row] - 1).bit_length() - 3)
                    keys = _keys(shingles, _FEW_LEVEL, 0) if len(shingles) <= FEW else np.concatenate(
                        [_keys((shingles * a).min(keepdims=True), level, k) for k, a in enumerate(_FACTORS)])
                    n = len(shingles) + len(keys)
                    item = batch["item_id"][first + row].as_py()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * n, pa.int64()), pa.array(np.repeat(np.array([0, 1], np.int32), [len(shingles), len(keys)])),
                         signed(np.concatenate([shingles, keys])), pa.array(np.full(n, len(shingles))), pa.array(np.full(n, level, np.int32))],
                        ["item_id", "kind", "hash", "n", "level"])

    return run


def _bits(hashes: DataFrame) -> np.ndarray:
    """A filter of a hash column, put together by Spark: one bit per hash in a table of fixed size."""
    at = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = hashes.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _window_keys(hashes: np.ndarray, own: np.ndarray, levels: list[int], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows' minima that pass the filter, with their rows."""
    counts = -(-np.diff(own) // SMALLEST)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    starts = own[:-1][rows] + (np.arange(len(rows)) - before[rows]) * SMALLEST
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for which, factor in enumerate(_FACTORS if len(rows) else []):
        least, at = np.minimum.reduceat(hashes * factor, starts), rows
        for level in range(max(levels) + 1):
            if level:  # two neighbours of a text become one stretch of twice the length
                count = np.bincount(at, minlength=len(own) - 1)
                place = np.arange(len(at)) - (np.cumsum(count) - count)[at]
                even = np.flatnonzero(place % 2 == 0)
                least, at = np.minimum.reduceat(least, even), at[even]
            if level in levels:
                windows = least.copy()
                same = at[1:] == at[:-1]
                windows[:-1][same] = np.minimum(least[:-1][same], least[1:][same])
                keys = _keys(windows, level, which)
                kept = _passes(bits, keys)
                found.append((keys[kept], at[kept]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _document_rows(size: int, levels: list[int], filters):
    """For documents with a key that an item may have: those keys (kind 1) and all shingles that an item may have (kind 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle_bits, key_bits = filters.value
        for batch in batches:
            for first, hashes, own in _ordered(batch["text"], size):
                keys, rows = _window_keys(hashes, own, levels, key_bits)
                of = np.repeat(np.arange(len(own) - 1), np.diff(own))
                known = np.flatnonzero(_passes(shingle_bits, hashes))
                single = _keys(hashes[known], _FEW_LEVEL, 0)
                few = _passes(key_bits, single)
                keys, rows = np.concatenate([keys, single[few]]), np.concatenate([rows, of[known[few]]])
                hit = np.zeros(len(own) - 1, dtype=bool)
                hit[rows] = True
                kept = known[hit[of[known]]]
                at = np.concatenate([rows, of[kept]])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at + first)), signed(np.concatenate([keys, hashes[kept]])),
                     pa.array(np.repeat(np.array([1, 0], np.int32), [len(rows), len(kept)]))], ["doc_id", "hash", "kind"])

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Pairs (``doc_id``, ``item_id``, ``containment``) of documents that hold a benchmark item.

    ``containment`` is the share of the item's distinct word shingles that the
    document has, at least ``percent`` / 100. Items shorter than ``size`` words
    are one shingle and are found only in texts that are equally short. Null or
    empty texts and rows without an id take part in no pair; repeated rows give
    one pair. An empty benchmark gives no pairs.
    """
    spark = docs.sparkSession
    items = staged(benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _item_rows(size), "item_id long, kind int, hash long, n long, level int").distinct(), "items")
    levels = sorted(r[0] for r in items.select("level").distinct().collect())
    if not levels:
        return spark.createDataFrame([], "doc_id long, item_id long, containment double")
    filters = spark.sparkContext.broadcast((_bits(items.where("kind = 0")), _bits(items.where("kind = 1"))))
    found = staged(docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _document_rows(size, levels, filters), "doc_id long, hash long, kind int").distinct(), "found")
    candidates = found.where("kind = 1").join(items.where("kind = 1").select("hash", "item_id"), "hash").select("doc_id", "item_id").distinct()
    shared = found.where("kind = 0").join(items.where("kind = 0").select("hash", "item_id", "n"), "hash").groupBy(
        "doc_id", "item_id").agg(F.count("*").alias("shared"), F.max("n").alias("n"))
    return shared.where(F.col("shared") * 100 >= F.col("n") * percent).join(candidates, ["doc_id", "item_id"]).select(
        "doc_id", "item_id", (F.col("shared") / F.col("n")).alias("containment"))
