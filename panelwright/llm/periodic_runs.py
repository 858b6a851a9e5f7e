"""Stretches of text that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that holds at least ``COPIES`` periods and ``LEAST`` words and
that no neighbouring word extends. Long periods are found through minimizers at
several scales. At scale ``k``, which covers the periods above ``k / 2`` up to
``k``, every position is hashed with its next ``k`` words, and of every
``k / 2`` neighbouring positions the one with the smallest hash is chosen. A run
repeats its hashes at distance ``q`` and therefore its choices too, so equal
choices that follow each other at a fitting distance mark it. Neighbouring marks
of one distance join up; what is left of the run on either side is shorter than
a window and is compared word by word. Periods too short for this are found by
comparing all words with those ``q`` later.

All steps take time proportional to the text, at each of its few scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.words import mix, span_hashes, text_blocks, word_spans

#: Periods that a run holds at least, and words.
COPIES = 4
LEAST = 6
#: Periods up to this one are found by direct comparison.
SHORT = 4

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _short_periods(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int | np.ndarray]]:
    for q in range(1, min(SHORT, len(words) - 1) + 1):
        starts, ends = _stretches((words[q:] == words[:-q]) & (text[q:] == text[:-q]))
        yield starts, ends + q, q


def _window_minima(hashes: np.ndarray, size: int) -> np.ndarray:
    """Positions with the smallest hash (the first of equal ones) of some ``size`` neighbours, a power of two."""
    at = np.arange(len(hashes))
    step = 1
    while step < size:
        left, right = at[:-step], at[step:]
        at = np.where(hashes[right] < hashes[left], right, left)
        step *= 2
    return at[np.concatenate([[True], at[1:] != at[:-1]])]


def _long_periods(words: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    hashes, k, place = words, 1, np.arange(len(words))
    while COPIES * (k // 2 + 1) <= sizes.max():
        # Texts too short for a run at this scale are left out from here on.
        long = (sizes >= COPIES * (k // 2 + 1))[text]
        if long.mean() < 0.8:
            words, text, hashes, place = words[long], text[long], hashes[long], place[long]
        if k > SHORT:
            for starts, ends, q in _at_scale(words, text, hashes, k):
                yield place[starts], place[ends - 1] + 1, q
        # The hash of 2k words from those of its halves; near the end of a text it is of no use.
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + mix(np.roll(hashes, -k) + np.uint64(k)))
        k *= 2


def _at_scale(words, text, hashes, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    window = k // 2
    if len(hashes) < window:
        return
    chosen = _window_minima(hashes, window)
    order = np.argsort(hashes[chosen], kind="stable")
    first, second = chosen[order[:-1]], chosen[order[1:]]
    apart = second - first
    # Only marks within one text: both copies of the k words have to lie in it.
    fits = (hashes[first] == hashes[second]) & (apart > window) & (apart <= k) & (second + k <= len(words))
    fits[fits] = text[first[fits]] == text[second[fits] + k - 1]
    first, apart = first[fits], apart[fits]
    if not len(first):
        return
    order = np.lexsort((first, apart))
    first, apart = first[order], apart[order]
    new = np.ones(len(first), dtype=bool)
    new[1:] = (apart[1:] != apart[:-1]) | (first[1:] > first[:-1] + k)
    heads = np.flatnonzero(new)
    starts, q = first[heads], apart[heads]
    ends = first[np.append(heads[1:], len(first)) - 1] + k
    # A long enough run exceeds its marks by less than a window on either side.
    kept = ends - starts + 2 * window + q >= COPIES * q
    starts, ends, q = starts[kept], ends[kept], q[kept]
    for some in np.array_split(np.arange(len(starts)), 1 + len(starts) * window // 1_000_000):
        steps = np.arange(window)
        yield (starts[some] - _matching(words, text, starts[some, None] - 1 - steps, q[some, None]),
               ends[some] + _matching(words, text, ends[some, None] + steps, q[some, None]) + q[some], q[some])


def _matching(words, text, at: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How many of each row's positions, from its first on, hold the word that follows ``q`` later in the same text."""
    inside = (at >= 0) & (at + q < len(words))
    here, there = np.where(inside, at, 0), np.where(inside, at + q, 0)
    equal = inside & (words[here] == words[there]) & (text[here] == text[there])
    return np.logical_and.accumulate(equal, axis=1).sum(axis=1)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of a block's texts, by start, then period.

    ``words`` holds one number per word, ``first`` each text's first word and,
    at its end, the number of words. Starts count from the block's first word.
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    parts = [np.zeros((0, 3), dtype=np.int64)]
    if len(words) > 1:
        for starts, ends, q in [*_short_periods(words, text), *_long_periods(words, text, sizes)]:
            length = ends - starts
            parts.append(np.stack([starts, length, np.broadcast_to(q, starts.shape)], axis=1)[length >= np.maximum(LEAST, COPIES * q)])
    found = np.concatenate(parts)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # The same stretch also has every multiple of its period.
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in text_blocks(batch["text"]):
            starts, ends, first = word_spans(data, offsets)
            found = find_runs(span_hashes(data, starts, ends, fold_case=False), first)
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            own = np.searchsorted(found[:, 0], first)
            runs = [[{"start": s, "length": n, "period": q} for s, n, q in (found[a:b] - [i, 0, 0]).tolist()] if b > a else []
                    for a, b, i in zip(own[:-1], own[1:], first, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, len(runs)), pa.array(np.diff(first)), pa.array(runs, _RUN_TYPE),
                 _joined(data, offsets, starts[kept], ends[kept], np.concatenate([[0], np.cumsum(kept)])[first])],
                ["doc_id", "n_words", "runs", "collapsed"])


def _joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each text's words with one space between them: the byte that follows a word becomes the space."""
    last = np.zeros(len(starts), dtype=bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    edges = np.zeros(len(data) + 2, dtype=np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends + ~last, 1)
    inside = np.cumsum(edges[:len(data)], dtype=np.int8).astype(bool)
    data = data.copy()
    data[ends[~last]] = 32
    sizes = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes), pa.py_buffer(data[inside])).cast(pa.string())


_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text with each run cut to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row, repeated ids included: ``doc_id``, ``n_words``,
    ``runs`` (by start, then period; starts count words from 0) and
    ``collapsed``, the remaining words with one space between them. Null, empty
    and blank texts have no words, no runs and an empty ``collapsed``. Words
    are runs of characters other than space and ``\\x09``-``\\x0D``; case counts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_collapse, f"doc_id long, n_words long, runs {_RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in short: per document the number of runs, the longest one and checksums of the rest."""
    longest = F.expr("array_max(transform(runs, r -> named_struct('length', r.length, 'before', -r.start, 'shorter', -r.period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
