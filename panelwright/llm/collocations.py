"""Phrases whose words occur together more often than their parts let expect.

Phrases are counted in two readings of the texts: the first counts words and
pairs, the second only phrases made of frequent pairs, since a phrase is never
more frequent than the pairs in it. The counts then form two sorted streams. In
the one ordered by a phrase's words from the left, every phrase follows the
phrases that it begins with, so one pass that remembers the last count of each
length knows the counts of all beginnings. In the one ordered from the right
the same pass gives the counts of all endings. A merge join of the two streams
has all that a score needs. Streams are split by ranges of phrases; each range
starts with the last counts of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.filters import filter_of, passes
from panelwright.llm.staging import staged
from panelwright.llm.words import mix, signed, span_hashes, text_blocks, word_spans
from panelwright.session import shared_dir

#: Hashes that a task gathers before it counts equal ones.
_AT_ONCE = 4_000_000

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 32]] = True
_EDGE = np.zeros(256, dtype=bool)
_EDGE[[ord(c) for c in ".,;:!?"]] = _EDGE[10:14] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Block:
    """The words of a block of texts, without regard to how they are spaced."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> None:
        self.data = _LOWER[data]
        self.starts, self.ends, first = word_spans(data, offsets, _BLANK | _EDGE)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        edges = np.cumsum(_EDGE[data])[self.starts] if len(data) else self.starts
        self.hashes = span_hashes(data, self.starts, self.ends)
        self.langs = langs[self.text]
        self.joined = (edges[1:] == edges[:-1]) & (self.text[1:] == self.text[:-1])

    def keys(self, size: int, at: np.ndarray) -> np.ndarray:
        """The hashes of the phrases of ``size`` words that start at the words ``at``."""
        total = self.langs[at] + np.uint64(size)
        for i in range(size):
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at + i])
        return total

    def phrases(self, size: int, at: np.ndarray) -> pa.Array:
        """The phrases themselves, with one space between words."""
        which = (at[:, None] + np.arange(size)).reshape(-1)
        lengths = self.ends[which] - self.starts[which] + 1
        ends = np.cumsum(lengths)
        source = np.repeat(self.starts[which] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        out = self.data[np.minimum(source, len(self.data) - 1)]
        out[ends - 1] = 32
        bounds = np.concatenate([[0], ends[size - 1::size]])
        # Every phrase but its last space.
        keep = np.ones(len(out), dtype=bool)
        keep[bounds[1:] - 1] = False
        return pa.LargeStringArray.from_buffers(
            len(at), pa.py_buffer(bounds - np.arange(len(bounds))), pa.py_buffer(out[keep])).cast(pa.string())


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, _Block]]:
    langs = batch["lang_key"].to_numpy().view(np.uint64)
    for first, data, offsets in text_blocks(batch["text"]):
        yield first, _Block(data, offsets, langs[first:first + len(offsets) - 1])


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of pairs by their hash."""
    gathered, n = [], 0
    for batch in batches:
        for _, block in _blocks(batch):
            gathered += [block.keys(1, np.arange(len(block.hashes))), block.keys(2, np.flatnonzero(block.joined))]
            n += len(gathered[-1]) + len(gathered[-2])
            if n > _AT_ONCE:
                yield _counted(gathered)
                gathered, n = [], 0
    if gathered:
        yield _counted(gathered)


def _counted(gathered: list[np.ndarray]) -> pa.RecordBatch:
    keys, times = np.unique(np.concatenate(gathered), return_counts=True)
    return pa.RecordBatch.from_arrays([signed(keys), pa.array(times, pa.int64())], ["key", "n"])


def _count_phrases(frequent, most_words: int):
    """Per block and phrase whose words and pairs pass the filter its count; without phrase, all words of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "size", "n"]
        for batch in batches:
            for first, block in _blocks(batch):
                langs = batch["lang"].slice(first)
                texts, words = np.unique(block.text, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(texts)), pa.nulls(len(texts), pa.string()), pa.array(np.zeros(len(texts), np.int32)), pa.array(words, pa.int64())], names)
                everywhere = np.arange(len(block.hashes))
                at = everywhere[passes(frequent.value, block.keys(1, everywhere))]
                pairs = np.flatnonzero(block.joined)
                linked = np.zeros(len(everywhere) + most_words, dtype=bool)
                linked[pairs[passes(frequent.value, block.keys(2, pairs))]] = True
                for size in range(1, most_words + 1):
                    if size > 1:
                        at = (np.flatnonzero(linked) if size == 2 else at[linked[at + size - 2]])
                    keys, where, times = np.unique(block.keys(size, at), return_index=True, return_counts=True)
                    own = at[where]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(block.text[own])), block.phrases(size, own), pa.array(np.full(len(own), size, np.int32)), pa.array(times, pa.int64())], names)

    return run


def _with_parts(counts: DataFrame, backwards: bool, most_words: int) -> DataFrame:
    """Adds ``parts``: the counts of the phrases that a phrase begins with (``backwards``: ends with), shortest first."""
    shared_dir(counts.sparkSession)
    stream = (
        counts.withColumn("order", F.reverse(F.split("phrase", " ")) if backwards else F.split("phrase", " "))
        .repartitionByRange("lang", "order").sortWithinPartitions("lang", "order")
        .select("lang", "phrase", "size", "n", "order", F.spark_partition_id().alias("part")).checkpoint())
    # One row per range and length: the last count of that length in the range.
    last = stream.groupBy("part", "size").agg(F.max_by("n", F.struct("lang", "order")).alias("n")).collect()
    ends = {(r["part"], r["size"]): r["n"] for r in last}
    before: dict[int, dict[int, int]] = {}
    known: dict[int, int] = {}
    for part in range(max((p for p, _ in ends), default=-1) + 1):
        before[part] = dict(known)
        known |= {size: ends[part, size] for size in range(1, most_words) if (part, size) in ends}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest: dict[int, int] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if latest is None:
                latest = dict(before[batch["part"][0].as_py()])
            size, n = batch["size"].to_numpy(), batch["n"].to_numpy()
            rows = np.arange(len(size))
            columns = np.zeros((len(size), most_words), dtype=np.int64)
            for k in range(1, most_words):
                at = np.maximum.accumulate(np.where(size == k, rows, -1))
                columns[:, k - 1] = np.where(at >= 0, n[at], latest.get(k, 0))
                latest[k] = int(columns[-1, k - 1])
            own = np.arange(most_words) < size[:, None] - 1
            offsets = np.concatenate([[0], np.cumsum(size - 1)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], batch["phrase"], batch["size"], batch["n"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(columns[own]))],
                ["lang", "phrase", "size", "n", "parts"])

    return stream.select("lang", "phrase", "size", "n", "part").mapInArrow(
        run, "lang string, phrase string, size int, n long, parts array<bigint>")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, most_words: int = 5) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``most_words`` words by how much more often they occur than by chance.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); other columns are
    ignored, and null or empty texts hold no words. A-Z count as a-z; a phrase
    lies between two of ``.,;:!?`` and line ends. With the counts ``a`` of the
    phrase, ``l`` and ``r`` of its two parts and ``n`` of all words, the score is
    ``1000 * a * n / (l * r)``, rounded down, at the cut where it is least (the
    leftmost of equal ones). Phrases need ``min_count`` occurrences, and those
    that only occur inside one longer such phrase are left out. Ties in the
    ranking go to the more frequent, then to the first phrase in byte order.
    Returns ``lang, rank, phrase, a, l, r, n, score``; an empty table gives none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).select(
        "lang", F.xxhash64("lang").alias("lang_key"), "text")
    short = texts.select("lang_key", "text").mapInArrow(_count_short, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = spark.sparkContext.broadcast(filter_of(short.where(F.col("n") >= min_count).select("key")))
    counts = staged(
        texts.mapInArrow(_count_phrases(frequent, most_words), "lang string, phrase string, size int, n long")
        .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= min_count)), "phrase-counts")
    totals = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    phrases = counts.where("size > 0")
    left = staged(_with_parts(phrases, False, most_words), "beginnings").withColumnRenamed("parts", "l")
    right = staged(_with_parts(phrases, True, most_words), "endings").withColumnRenamed("parts", "r")

    # A phrase that is as frequent as one a word longer never occurs without it.
    inner = left.where("size > 2 and n = l[size - 2]").select("lang", F.expr("substring_index(phrase, ' ', size - 1)").alias("phrase")).union(
        right.where("size > 2 and n = r[size - 2]").select("lang", F.expr("substring_index(phrase, ' ', 1 - size)").alias("phrase")))
    both = left.where("size > 1").join(right.select("lang", "phrase", "r").hint("merge"), ["lang", "phrase"]).join(inner.hint("merge"), ["lang", "phrase"], "left_anti")
    cuts = F.expr("""transform(sequence(1, size - 1), k -> named_struct(
        'score', CAST(1000 * n AS DECIMAL(18, 0)) * CAST(words AS DECIMAL(19, 0))
                 div (CAST(l[k - 1] AS DECIMAL(19, 0)) * CAST(r[size - k - 1] AS DECIMAL(19, 0))),
        'k', k, 'l', l[k - 1], 'r', r[size - k - 1]))""")
    scored = both.join(totals, "lang").withColumn("cut", F.array_min(cuts)).select(
        "lang", "phrase", F.col("n").alias("a"), F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("words").alias("n"), F.col("cut.score").alias("score"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share first, so that no task ranks a whole language.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    some = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares))).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
