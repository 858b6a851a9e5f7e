"""Scores documents by an n-gram language model of the whole corpus, with stupid backoff.

The score of a word after its ``order - 1`` predecessors is the n-gram's count
over its context's count; where the corpus has no such n-gram, the score of the
next shorter one times ``BACKOFF``, down to the word's share of all words.
A document's own words are left out of the counts, so that a text is judged by
what the rest of the corpus knows.

The count tables are keyed by n-gram hash and never leave the cluster. Blocks
of documents list their distinct n-grams, packed by hash range; each range sums
the counts of all blocks and returns them to the blocks that asked. A frequent
n-gram is one entry per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.staging import staged
from panelwright.llm.words import mix, span_hashes, text_blocks, word_spans

BACKOFF = 0.4
#: Bytes of text in a block; larger blocks repeat more of their n-grams.
BLOCK_BYTES = 4 << 20
#: Distinct n-grams of all blocks that one hash range holds, on average.
RANGE_ENTRIES = 1_000_000

#: Bits of a word's hash.
WORD_BITS = 48
#: Bits of an n-gram's hash beyond those that the number of n-grams needs.
SPARE_BITS = 20

_BLOCK = "block long, doc_ids array<long>, words binary, vocabulary binary, offsets binary, n_words long"


def _planes(x: np.ndarray) -> bytes:
    """Integers compressed with equal bytes of all of them together, after their number."""
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T)
    return len(x).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unplanes(data: bytes, kind: str) -> np.ndarray:
    size, n = np.dtype(kind).itemsize, int.from_bytes(data[:8], "little")
    if not n:
        return np.zeros(0, kind)
    planes = pa.decompress(data[8:], decompressed_size=n * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, n).T).view(kind).reshape(-1)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
            starts, ends, own = word_spans(data, offsets)
            vocabulary, words = np.unique(span_hashes(data, starts, ends) >> np.uint64(64 - WORD_BITS), return_inverse=True)
            rows = batch["doc_id"].slice(first, len(own) - 1).to_pylist()
            block += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([rows], pa.list_(pa.int64())), pa.array([_planes(words.astype(np.uint32))], pa.binary()),
                 pa.array([_sorted_planes(vocabulary)], pa.binary()), pa.array([own.astype(np.int64).tobytes()], pa.binary()), pa.array([len(words)])],
                ["block", "doc_ids", "words", "vocabulary", "offsets", "n_words"])


def _sorted_planes(x: np.ndarray) -> bytes:
    """Sorted integers as the steps between them."""
    return _planes(np.diff(x, prepend=np.uint64(0)))


def _unsorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unplanes(data, "<u8"), dtype=np.uint64)


class Block:
    """The n-grams of a block: per order the hash at each position, and whether the text has begun early enough."""

    def __init__(self, words: bytes, vocabulary: bytes, offsets: bytes, order: int, bits: int) -> None:
        self.offsets = np.frombuffer(offsets, np.int64)
        ids = _unplanes(words, "<u4") if words else np.zeros(0, np.uint32)
        known = mix(_unsorted(vocabulary)) if vocabulary else np.zeros(0, np.uint64)
        word = known[ids] if len(ids) else np.zeros(0, np.uint64)
        self.rows = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        self.place = np.arange(len(word)) - self.offsets[:-1][self.rows]
        self.grams = [word]
        for n in range(1, order):
            longer = np.zeros_like(word)
            longer[n:] = mix(self.grams[-1][n - 1:-1] * np.uint64(0x9E3779B97F4A7C15) + word[n:])
            self.grams.append(longer)
        kept = np.uint64(64 - bits)
        self.grams = [g >> kept for g in self.grams]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """All distinct n-gram hashes, sorted, with their counts in the block."""
        return np.unique(np.concatenate([g[self.place >= n] for n, g in enumerate(self.grams)]), return_counts=True)


def _asked(order: int, bits: int, ranges: int):
    """Per block and hash range the block's n-grams and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, vocabulary, offsets in zip(
                    *(batch[c].to_pylist() for c in ("block", "words", "vocabulary", "offsets")), strict=True):
                grams, counts = Block(words, vocabulary, offsets, order, bits).distinct()
                part = (grams >> np.uint64(bits - 30)) * np.uint64(ranges) >> np.uint64(30)
                part = part.astype(np.int64)
                begins = np.flatnonzero(np.diff(part, prepend=-1))
                own = [slice(a, b) for a, b in zip(begins, [*begins[1:], len(part)], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[begins]), pa.array([block] * len(own), pa.int64()), pa.array([_sorted_planes(grams[x]) for x in own], pa.binary()),
                     pa.array([_planes(counts[x].astype(np.uint32)) for x in own], pa.binary())], ["part", "block", "grams", "counts"])

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Adds up one hash range's counts and tells each block how often all others have its n-grams."""
    asked = [_unsorted(x) for x in table["grams"].to_pylist()]
    counts = np.concatenate([_unplanes(x, "<u4") for x in table["counts"].to_pylist()])
    grams, at = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(at, weights=counts, minlength=len(grams)).astype(np.uint64)[at] - counts
    cuts = np.cumsum([len(x) for x in asked])[:-1]
    return pa.table({"block": table["block"], "part": table["part"],
                     "totals": pa.array([_planes(x) for x in np.split(totals, cuts)], pa.binary())})


def _own_counts(rows: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How often each position's n-gram occurs in its own document."""
    _, at, n = np.unique(mix(grams ^ mix(rows.astype(np.uint64))), return_inverse=True, return_counts=True)
    return n[at]


def _scored(order: int, bits: int, n_words: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        result = []
        answers = answers.sort_by("part")
        totals = np.concatenate([np.zeros(0, np.uint64), *(_unplanes(x, "<u8") for x in answers["totals"].to_pylist())])
        for doc_ids, words, vocabulary, offsets in zip(
                *(table[c].to_pylist() for c in ("doc_ids", "words", "vocabulary", "offsets")), strict=True):
            block = Block(words, vocabulary, offsets, order, bits)
            grams, inside = block.distinct()
            known = totals + inside.astype(np.uint64) if len(totals) else totals
            lengths = np.diff(block.offsets)
            rest = np.maximum(n_words - lengths, 1)[block.rows]
            score, context = np.log(1 / (rest + 1.0)), rest.astype(float)
            for n, own in enumerate(block.grams):
                there = block.place >= n
                count = np.zeros(len(own))
                count[there] = known[np.searchsorted(grams, own[there])].astype(float) - _own_counts(block.rows[there], own[there])
                seen = count > 0
                score = np.where(seen, np.log(np.maximum(count, 1) / np.maximum(context, np.maximum(count, 1))),
                                 score + np.log(BACKOFF) * (there & (n > 0)))
                context = np.concatenate([[0.0], count[:-1]])
            total = np.bincount(block.rows, weights=score, minlength=len(lengths))
            result.append(pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_words": lengths, "log_score": total}))
        return pa.concat_tables(result)

    return run


def lm_scores(docs: DataFrame, order: int = 3) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (sum of the words' log scores) and ``mean_log_score`` of every row.

    Null, empty and blank texts have no words, a ``log_score`` of 0 and a null
    mean. Repeated rows are scored one by one and support each other. Rows
    without ``doc_id`` are scored too. Other columns are ignored.
    """
    blocks = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _to_blocks, _BLOCK), "blocks")
    n_words = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    bits = min(64, (n_words * order).bit_length() + SPARE_BITS)
    ranges = 1 + n_words * order // RANGE_ENTRIES
    answers = blocks.select("block", "words", "vocabulary", "offsets").mapInArrow(
        _asked(order, bits, ranges), "part long, block long, grams binary, counts binary").groupBy("part").applyInArrow(
        _answer, "block long, part long, totals binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scored(order, bits, n_words), "doc_id long, n_words long, log_score double").withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
