"""Removes passages that repeat earlier text, line by line.

A line ends at a line break or, within a paragraph, at the end of a sentence.
A passage is a run of whole lines with ``min_words`` words or more that has
fewer without its first or without its last line. Any longer repeat consists of
such passages, so a line is deleted exactly if a passage around it occurs
earlier.

Most text repeats nothing, and its passages are never listed: every run of
lines with at least ``GRAM_WORDS`` words has a hash, and of each stretch of
``min_words`` words the run with the smallest hash is its fingerprint
(winnowing). Equal passages share a fingerprint, so only passages around
fingerprints that occur more than once are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.staging import staged
from panelwright.llm.words import run_hashes, signed, span_hashes, text_blocks, word_spans

GRAM_WORDS = 20

_STOP = np.zeros(256, dtype=bool)
_STOP[[ord("."), ord("!"), ord("?")]] = True


class Lines:
    """The lines of a block of texts: byte spans, content hashes and word counts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        after = np.zeros(len(data) + 1, dtype=bool)
        after[1:] = data == 10
        after[2:] |= (data[1:] == 32) & _STOP[data[:-1]]
        after[offsets] = True
        self.bounds = np.flatnonzero(after[:len(data)]) if len(data) else np.zeros(0, np.int64)
        self.first = np.searchsorted(self.bounds, offsets)
        self.bounds = np.append(self.bounds, len(data))
        starts, ends, _ = word_spans(data, offsets)
        at = np.searchsorted(starts, self.bounds)
        self.words = np.diff(at)
        self.hashes = np.zeros(len(self.words), dtype=np.uint64)
        full = self.words > 0
        self.hashes[full] = span_hashes(data, starts[at[:-1][full]], ends[at[1:][full] - 1], fold_case=False)


def _fingerprints(lines: Lines, row: int, min_words: int) -> np.ndarray:
    """Positions and hashes of a text's fingerprints."""
    first, last = lines.first[row], lines.first[row + 1]
    words = np.concatenate([[0], np.cumsum(lines.words[first:last])])
    if words[-1] < min_words:
        return np.zeros((0, 2), dtype=np.uint64)
    ends = np.searchsorted(words, words[:-1] + GRAM_WORDS)
    ends = ends[ends < len(words)]
    grams = run_hashes(lines.hashes[first:last], np.arange(len(ends)), ends)
    # A window begins at a line and holds the runs that end within min_words words.
    window = np.searchsorted(words, words[:-1] + min_words)
    window = window[window < len(words)]
    beyond = np.maximum(np.searchsorted(ends, window, side="right"), np.arange(len(window)) + 1)
    chosen, last, again = [], -1, False
    for at, end in enumerate(beyond.tolist()):
        lowest = end - 1 - int(grams[at:end][::-1].argmin())
        # Among equal runs the one chosen before stays, so that repetitive text has few fingerprints. One more
        # of them shows that the text may repeat itself.
        if last < at or grams[lowest] != grams[last]:
            last, again = lowest, False
            chosen.append(last)
        elif lowest != last and not again:
            again = True
            chosen.append(lowest)
    return np.column_stack([np.array(chosen, dtype=np.uint64), grams[chosen]])


def _line_rows(min_words: int):
    """Rows of two kinds: a text's lines (hashes, words), and its fingerprints (fingerprint, line)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "line", "fingerprint", "hashes", "words"]
        for batch in batches:
            for start, data, offsets in text_blocks(batch["text"]):
                lines, n = Lines(data, offsets), len(offsets) - 1
                ids = batch["doc_id"].slice(start, n)
                found = [_fingerprints(lines, row, min_words) for row in range(n)]
                rows = np.repeat(np.arange(n), [len(x) for x in found])
                marks = np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), pa.array(marks[:, 0].astype(np.int64)), signed(marks[:, 1]),
                     pa.nulls(len(rows), pa.binary()), pa.nulls(len(rows), pa.binary())], names)
                long = np.array([i for i in range(n) if len(found[i])], dtype=np.int64)
                own = [slice(lines.first[i], lines.first[i + 1]) for i in long]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(long)), pa.nulls(len(long), pa.int64()), pa.nulls(len(long), pa.int64()),
                     pa.array([lines.hashes[x].tobytes() for x in own], pa.binary()),
                     pa.array([lines.words[x].astype(np.uint32).tobytes() for x in own], pa.binary())], names)

    return run


def _passages(min_words: int):
    """The passages (hash, begin, end) of each text that hold one of its given lines."""

    def table(found: list[np.ndarray]) -> pa.RecordBatch:
        passages = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(passages[:, i]) for i in range(4)], ["passage", "doc_id", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = [np.zeros((0, 4), dtype=np.int64)], 0
            for row, doc in enumerate(batch["doc_id"].to_pylist()):
                hashes = np.frombuffer(batch["hashes"][row].as_py(), np.uint64)
                words = np.concatenate([[0], np.cumsum(np.frombuffer(batch["words"][row].as_py(), np.uint32), dtype=np.int64)])
                at = np.arange(len(words))
                ends = np.searchsorted(words, words + min_words)
                begins = np.searchsorted(words, words - min_words, side="right") - 1
                last = begins >= 0
                last &= ends[begins] != at
                spans = np.concatenate([np.column_stack([at, ends])[ends < len(words)], np.column_stack([begins, at])[last]])
                given = np.zeros(len(words), dtype=np.int64)
                given[batch["lines"][row].values.to_numpy() + 1] = 1
                given = np.cumsum(given)
                begin, end = spans[given[spans[:, 1]] > given[spans[:, 0]]].T
                found.append(np.column_stack([run_hashes(hashes, begin, end).view(np.int64), np.full(len(begin), doc), begin, end]))
                n += len(begin)
                if n >= 100_000:
                    yield table(found)
                    found, n = found[:1], 0
            yield table(found)

    return run


def _repeated(rows: DataFrame, key: str, line: str) -> DataFrame:
    """The keys that occur at more than one place, with the first place (``source_id``, ``source_line``).

    They are staged because Spark splits the rows of a frequent key only in joins of plain tables.
    """
    place = F.struct("doc_id", line)
    return staged(rows.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select(
        key, F.col("first.doc_id").alias("source_id"), F.col(f"first.{line}").alias("source_line")), f"repeated-{key}")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines (``doc_id``, ``begin``, ``end``) that repeat earlier text; they may overlap.

    Earlier means a smaller ``doc_id``, or a line further up in the same text.
    Rows without ``doc_id`` or text have no runs.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = staged(texts.mapInArrow(
        _line_rows(min_words), "doc_id long, line long, fingerprint long, hashes binary, words binary"), "lines")
    marks = rows.where("line is not null").select("fingerprint", "doc_id", "line")
    shared = marks.join(_repeated(marks, "fingerprint", "line"), "fingerprint").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    lines = rows.where("hashes is not null").select("doc_id", "hashes", "words").dropDuplicates(["doc_id"])
    passages = staged(shared.join(lines, "doc_id").select("doc_id", "lines", "hashes", "words").mapInArrow(
        _passages(min_words), "passage long, doc_id long, begin long, end long"), "passages")
    return passages.join(_repeated(passages, "passage", "begin"), "passage").where(
        "doc_id != source_id or begin != source_line").select("doc_id", "begin", "end")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch["text"].to_pylist(), np.zeros(batch.num_rows, dtype=np.int64)
        runs = batch["runs"]
        for row in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)).tolist():
            if texts[row] is None:
                continue
            data = np.frombuffer(texts[row].encode(), dtype=np.uint8)
            lines = Lines(data, np.array([0, len(data)]))
            own, n = runs[row].values, len(lines.words) + 1
            opened, closed = (np.bincount(own.field(x).to_numpy(), minlength=n) for x in ("begin", "end"))
            gone = np.cumsum(opened - closed)[:-1] > 0
            removed[row] = lines.words[gone].sum()
            texts[row] = data[~np.repeat(gone, np.diff(lines.bounds))].tobytes().decode()
        columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in batch.schema.names if c != "runs"]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(removed)], [c for c in batch.schema.names if c != "runs"] + ["removed_words"])


def without_repeated_lines(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "text"), min_words: int = 50) -> DataFrame:
    """``docs`` with later repeats of ``min_words`` words or more cut out of ``text``.

    Returns the named ``columns`` and ``removed_words``, one row per input row.
    The first occurrence stays. A text that repeats earlier ones completely
    becomes empty; null texts stay null; rows without ``doc_id`` are returned
    as they are. ``doc_id`` identifies a text: rows that repeat both count as
    one.
    """
    runs = staged(repeated_runs(docs, min_words), "repeats").groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("begin", "end")).alias("runs"))
    kept = docs.select(*columns)
    joined = kept.join(runs, kept["doc_id"] == runs["of"], "left").select(*(kept[c] for c in columns), "runs")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return joined.mapInArrow(_without, f"{schema}, removed_words long")
