"""Similarity join of documents by the Jaccard similarity of their word shingles.

Pigeonhole over a partitioned universe. Documents are handled in bands of set
size. In a band, hashing deals the universe of shingles into segments; two sets
that are similar enough differ in at most ``D`` shingles, so

* of more than ``D`` segments, one holds equal subsets in both sets, and
* a segment whose subsets differ by one shingle is found through its
  one-deletion neighbourhood (the subset, and the subset without each of its
  members), which accounts for two differences at once.

How many segments of either kind a band gets follows from the expected cost:
rows to index against pairs that frequent shingles would bring together. Of the
plain segments a set indexes only the rarest ``D + 1``, which suffices whatever
the order. Of larger sets it takes ``D + 1 + s`` instead: similar sets then agree
in more than ``s`` of them, so it is enough to index a fixed share of all segments,
chosen by hash, of which ``s`` holds ``SURE`` on average. Long texts thus have no
more entries than others, at a chance of less than one in 10^10 that a pair right
at the limit has none in common. Sets that share an index entry are compared exactly.

Equal sets are one node from the start. Within a large group of similar sets,
each is first compared with one partner only; further pairs are compared where
that left sets with a common entry in different components. So no group is
expanded into all its pairs, and no link between components is lost. Parity
sketches rule out most pairs without reading the texts: they bound the
difference of two sets from below. A short one of fixed size is tested within
the join that forms the pairs, a longer one that grows with the set before the
texts are fetched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.components import components
from panelwright.llm.staging import staged
from panelwright.llm.words import block_shingle_sets, mix, shingle_sets, signed, text_blocks

#: Ratio of the largest to the smallest set size of a band.
BAND = 1.5
#: The most frequent shingles, which decide what counts as rare. Any list is right; this bounds its size.
FREQUENT = 60_000
#: A shingle counts as frequent where this many texts of one block have it.
OFTEN = 4
#: Bits of the filter of shared index entries: a fixed size, so it can be sent to all tasks.
FILTER_BITS = 27
FILTER_HASHES = 4
#: Words of 64 bits in a set's parity sketch. Two sketches differ in no more bits than their sets in shingles.
PARITY = 16
#: Entries that similar large sets have in common on average, at least. None at all has a probability of exp(-SURE).
SURE = 25
#: Bytes of text that an index pass takes at a time.
INDEXED = 1 << 20

_PASSED = "entry long, node long, n long, text string, sketch binary" + "".join(f", parity{i} long" for i in range(PARITY))


@dataclass(frozen=True)
class Band:
    """How the sets of one size band are indexed, for pairs whose smaller set lies in the band."""

    number: int
    smallest: int
    largest: int
    plain: int  # segments matched as they are
    loose: int  # segments matched with their one-deletion neighbourhoods
    loose_share: float  # share of the universe dealt to those
    spare: int = 0  # segments in which similar sets agree beyond the first
    indexed: float = 1.0  # share of the plain segments that are indexed


def most_differences(a: int | np.ndarray, b: int | np.ndarray, percent: int):
    """In how many elements two sets of sizes ``a`` and ``b`` may differ at a Jaccard similarity of ``percent``."""
    return (a + b) * (100 - percent) // (100 + percent)


def _enough_segments(need: int, members: float) -> int:
    """Segments of which, five standard deviations below the mean, ``members`` shingles fill at least ``need``.

    No more than that: the more shingles a segment holds, the rarer do sets that are only half alike agree in it.
    """
    segments = need
    while need and segments < 1000 * need:
        empty = math.exp(-members / segments)
        spread = math.sqrt(max(0.0, segments * empty * (1 - (1 + members / segments) * empty)))
        if segments * (1 - empty) - 5 * spread >= need:
            break
        segments = math.ceil(1.03 * segments)
    return segments


def allocate(number: int, percent: int, frequent_share: float, mean_frequency: float) -> Band:
    """Chooses the segments of a band by expected cost per set."""
    smallest, largest = math.ceil(BAND ** number), math.ceil(BAND ** (number + 1)) - 1
    worst = int(most_differences(largest, largest * 100 // percent, percent))
    options = []
    for loose in {0, (worst + 1) // 4, (worst + 2) // 2}:
        need = max(0, worst + 1 - 2 * loose)
        plain = _enough_segments(need, largest * need / (2 * loose + need))
        share = 2 * loose / (2 * loose + need)
        size = largest * share / max(1, loose)
        rare_segments = plain * (1 - math.exp(-largest * (1 - share) / max(1, plain) * (1 - frequent_share)))
        common = max(0.0, need - rare_segments) + loose * (1 + size) * frequent_share ** max(1.0, size - 1)
        options.append((need + loose + largest * share + common * mean_frequency, Band(number, smallest, largest, plain, loose, share)))
    spare = worst // 2
    if (worst + 1 + spare) * SURE < (worst + 1) * spare:
        least = int(most_differences(smallest, smallest * 100 // percent, percent))
        plain = max(_enough_segments(worst + 1 + spare, largest), _enough_segments(least + 1 + spare, smallest))
        return Band(number, smallest, largest, plain, 0, 0.0, spare, SURE / spare)
    return min(options, key=lambda x: x[0])[1]


def _set_rows(size: int):
    """Per text its set's size and fingerprint (kind 0); and per block its frequent shingles with their band (kind 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "doc_id", "n", "node", "band"]
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"], INDEXED):
                hashes, rows = block_shingle_sets(data, offsets, size)
                count = len(offsets) - 1
                n = np.bincount(rows, minlength=count)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])
                ends = np.cumsum(n)
                node = mix(sums[ends] - sums[ends - n] + n.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.zeros(count, np.int32)), batch["doc_id"].slice(first, count), pa.array(n), signed(node),
                     pa.array(np.log(np.maximum(n, 1)) // math.log(BAND), pa.int32(), safe=False)], names)
                found, times = np.unique(hashes, return_counts=True)
                often = times >= OFTEN
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ones(often.sum(), np.int32)), pa.nulls(int(often.sum()), pa.int64()),
                     pa.array(times[often]), signed(found[often]), pa.nulls(int(often.sum()), pa.int32())], names)

    return run


def _parities(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Per set, for each of the sketch's bits, whether an odd number of its shingles fall on it."""
    bits = 64 * PARITY
    odd = np.bincount(rows * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=count * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(count, PARITY)


def _sketches(hashes, rows, n: np.ndarray) -> pa.Array:
    """Per set a parity sketch with two to four bits for each shingle, a power of two in all."""
    bits = np.int64(1) << np.ceil(np.log2(np.maximum(2 * n, 64))).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(bits)])
    at = starts[rows] + (hashes & (bits[rows] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(at, minlength=starts[-1]) & 1).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((starts // 8).astype(np.int32)), pa.py_buffer(odd)])


def _least_difference(a: bytes, b: bytes) -> int:
    """In how many shingles two sets differ at least, by their sketches; the longer one is folded to the shorter."""
    a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.unpackbits(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


class Index:
    """Index entries of text blocks."""

    def __init__(self, bands: dict[int, Band], frequent: np.ndarray, times: np.ndarray, percent: int, size: int) -> None:
        self.bands, self.frequent, self.times, self.percent, self.size = bands, frequent, times, percent, size

    def entries(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Entries and their rows; per row the set's size, node and parity sketches."""
        hashes, rows = block_shingle_sets(data, offsets, self.size)
        n = np.bincount(rows, minlength=len(offsets) - 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])
        ends = np.cumsum(n)
        nodes = mix(sums[ends] - sums[ends - n] + n.astype(np.uint64))
        rarity = np.ones(len(hashes), dtype=np.int64)
        if len(self.frequent) and len(hashes):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            rarity = np.where(self.frequent[at] == hashes, self.times[at], 1)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for band in self.bands.values():
            inside = (n >= band.smallest) & (n * self.percent <= 100 * band.largest)
            if inside.any():
                own = inside[rows]
                found.append(self._of_band(band, hashes[own], rows[own], rarity[own], n))
        return (np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]), n, nodes,
                _parities(hashes, rows, len(n)), _sketches(hashes, rows, n))

    def _of_band(self, band: Band, hashes, rows, rarity, n) -> tuple[np.ndarray, np.ndarray]:
        salt = mix(np.array([band.number + 1], dtype=np.uint64))
        dealt = mix(hashes ^ salt)
        place = (dealt >> np.uint64(11)).astype(np.float64) / float(1 << 53)
        loose = place < band.loose_share
        segment = np.where(loose, place / max(band.loose_share, 1e-9) * band.loose,
                           band.loose + (place - band.loose_share) / max(1 - band.loose_share, 1e-9) * band.plain).astype(np.int64)
        segment = np.minimum(segment, band.loose + band.plain - 1)
        order = np.argsort(rows << 32 | segment)
        rows, segment, dealt, rarity = rows[order], segment[order], mix(dealt[order]), rarity[order]
        begins = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (segment[1:] != segment[:-1])]))
        members = np.diff(np.append(begins, len(rows)))
        subset = np.add.reduceat(dealt, begins)
        rows_of, segment_of = rows[begins], segment[begins]
        rare = np.minimum.reduceat(rarity, begins)
        key = mix(segment_of.astype(np.uint64) ^ salt)
        plain = segment_of >= band.loose
        near = ~plain
        # A loose segment without a common entry has two differences, or one if it holds a single shingle.
        covered = np.bincount(rows_of[near], weights=np.minimum(members[near], 2), minlength=len(n)).astype(np.int64)
        out = [self._rarest(band, mix(subset + key)[plain], rows_of[plain], rare[plain], n, covered, salt)]
        if band.loose:
            out.append((mix(subset[near] + key[near]), rows_of[near]))
            which = np.repeat(np.arange(len(begins)), members)
            several = near[which] & (members[which] > 1)
            out.append((mix(subset[which] - dealt + key[which])[several], rows[several]))
        return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])

    def _rarest(self, band: Band, entries, rows, rare, n, covered, salt) -> tuple[np.ndarray, np.ndarray]:
        """Of each set's plain segments the rarest that suffice.

        Sets with too few filled segments index all of them, and an entry that
        all such sets of the band share.
        """
        sizes = np.where(n <= band.largest, n * 100 // self.percent, band.largest)
        need = np.maximum(most_differences(n, sizes, self.percent) + 1 + band.spare - covered, 0)
        count = np.bincount(rows, minlength=len(n))
        level = np.minimum(np.ceil(np.log2(rare)), 15).astype(np.uint64)
        rank = rows.astype(np.uint64) << np.uint64(41) | level << np.uint64(37) | entries >> np.uint64(27)
        order = np.argsort(rank)
        rank = np.append(rank[order], np.uint64(2**64 - 1))
        ends = np.cumsum(count)
        last = rank[np.where((need > 0) & (count > 0), ends - count + np.minimum(need, count) - 1, -1)]
        kept = (rank[:-1] <= last[rows[order]]) & (need[rows[order]] > 0)
        kept &= (entries[order] & np.uint64(0xFFFFFF)) < band.indexed * (1 << 24)
        short = np.flatnonzero((n >= band.smallest) & (n * self.percent <= 100 * band.largest) & (count < need))
        common = mix(np.array([0xE4], dtype=np.uint64) ^ salt)
        return np.concatenate([entries[order][kept], np.repeat(common, len(short))]), np.concatenate([rows[order][kept], short])


def _filter_positions(entries: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(FILTER_HASHES):
        yield (entries * np.uint64(0x9E3779B97F4A7C15 + 2 * i)) >> np.uint64(64 - FILTER_BITS)


def _shared_filter(shared: DataFrame) -> np.ndarray:
    """A Bloom filter of the shared entries, put together by Spark; its size does not depend on the data."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(list(_filter_positions(batch["entry"].to_numpy().view(np.uint64))))
            yield pa.RecordBatch.from_arrays(
                [signed(at >> np.uint64(6)), signed(np.uint64(1) << (at & np.uint64(63)))], ["word", "bits"])

    found = shared.select("entry").mapInArrow(words, "word long, bits long").groupBy("word").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _entries(index, only=None):
    """Rows (entry, node); with a filter only entries that it passes, and the texts that have some."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"], INDEXED):
                entries, rows, n, nodes, parities, sketches = index.value.entries(data, offsets)
                if only is None:
                    yield pa.RecordBatch.from_arrays([signed(entries), signed(nodes[rows])], ["entry", "node"])
                    continue
                passed = np.ones(len(entries), dtype=bool)
                for at in _filter_positions(entries):
                    passed &= (only.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
                entries, rows = entries[passed], rows[passed]
                if not len(entries):
                    continue
                texts = np.unique(rows)
                texts = texts[np.unique(nodes[texts], return_index=True)[1]]
                names = ["entry", "node", "n", "text", "sketch", *(f"parity{i}" for i in range(PARITY))]
                yield pa.RecordBatch.from_arrays(
                    [signed(entries), signed(nodes[rows]), pa.array(n[rows]), pa.nulls(len(rows), pa.string()), pa.nulls(len(rows), pa.binary()),
                     *(pa.nulls(len(rows), pa.int64()) for _ in range(PARITY))], names)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(texts), pa.int64()), signed(nodes[texts]), pa.array(n[texts]),
                     batch["text"].take(pa.array(texts + first)).cast(pa.string()), sketches.take(pa.array(texts)),
                     *(pa.array(np.ascontiguousarray(parities[texts, i])) for i in range(PARITY))], names)

    return run


def _alike_in_size(n: F.Column, m: F.Column, percent: int) -> F.Column:
    """Whether sets of these sizes can be as similar as asked: the smaller one at best lies in the larger."""
    return (100 * n >= percent * m) & (100 * m >= percent * n)


def _similar(percent: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, first, of = np.unique(batch["a"].to_numpy(), return_index=True, return_inverse=True)
            known = list(shingle_sets(batch["text_a"].take(pa.array(first)), size))
            links = []
            for i, other in enumerate(shingle_sets(batch["text_b"], size)):
                own = known[of[i]]
                both = len(own) + len(other) - len(np.union1d(own, other))
                links.append(100 * both >= percent * (len(own) + len(other) - both))
            mask = pa.array(links, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(mask), batch["b"].filter(mask)], ["a", "b"])

    return run


def _possible(percent: int):
    """Drops pairs whose sketches differ more than similar sets can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = most_differences(batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), percent)
            least = [_least_difference(a.as_py(), b.as_py()) for a, b in zip(batch["sketch_a"], batch["sketch_b"], strict=True)]
            mask = pa.array(np.array(least, dtype=np.int64) <= most)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(mask), batch["b"].filter(mask)], ["a", "b"])

    return run


def _sides(pairs: DataFrame, of: DataFrame) -> DataFrame:
    """``pairs`` with the columns of ``of`` for either node, ending in ``_a`` and ``_b``."""
    for side in "ba":
        pairs = pairs.join(of.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in of.columns if c != "node")), side)
    return pairs


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs whose sets are as similar as asked, compared exactly.

    Only texts of pairs that their sketches leave possible are fetched; ``texts`` may repeat a node.
    """
    pairs = staged(_sides(pairs, sketches).select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(
        _possible(percent), "a long, b long"), "possible")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    both = _sides(pairs, texts.join(asked, "node", "left_semi").dropDuplicates(["node"]))
    return staged(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(percent, size), "a long, b long"), "similar")


def similar_documents(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Classes of documents linked by shingle sets with a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (0 for null, empty or blank texts, which link
    with nothing) and ``component_id`` (the smallest ``doc_id`` reachable by
    links, itself included). Texts with fewer than ``size`` words count as one
    shingle. Rows without ``doc_id`` keep a null there; their component is the
    smallest id among the others in it. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = staged(texts.mapInArrow(_set_rows(size), "kind int, doc_id long, n long, node long, band int"), "sets")
    sets = found.where("kind = 0").select("doc_id", "n", "node", "band")

    often = found.where("kind = 1").groupBy("node").agg(F.sum("n").alias("times")).orderBy(F.desc("times"), "node").limit(FREQUENT).toArrow()
    hashes, times = often["node"].to_numpy().view(np.uint64), often["times"].to_numpy()
    order = np.argsort(hashes)
    bands = sets.where("n > 0").groupBy("band").agg(F.sum("n")).collect()
    share = min(0.9, times.sum() / max(1, sum(r[1] for r in bands)))
    chosen = {b: allocate(b, percent, share, float(times.mean()) if len(times) else 0.0)
              for b in sorted({x for r in bands for x in (r[0] - 1, r[0], r[0] + 1) if x >= 0})}
    index = spark.sparkContext.broadcast(Index(chosen, hashes[order], times[order], percent, size))

    shared = staged(texts.select("text").mapInArrow(_entries(index), "entry long, node long").groupBy("entry").agg(
        F.min("node").alias("first"), F.max("node").alias("last")).where("first != last").select("entry"), "shared")
    only = spark.sparkContext.broadcast(_shared_filter(shared))
    passed = staged(texts.select("text").mapInArrow(_entries(index, only), _PASSED), "entries")
    members = passed.where("entry is not null").select("entry", "node", "n").distinct().join(shared, "entry")
    # A passage that several texts share gives many entries with the same members. One of them stands for all.
    alike = members.groupBy("entry").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who")).groupBy("size", "who").agg(
        F.min("entry").alias("entry"), F.count("*").alias("times"))
    members = staged(members.join(alike.drop("who"), "entry"), "members")
    compared = passed.where("text is not null").select("node", "text")
    parities = [f"parity{i}" for i in range(PARITY)]
    sketches = passed.where("sketch is not null").select("node", "n", "sketch", *parities).dropDuplicates(["node"])
    whole_sketches = sketches.select("node", "n", "sketch")

    # The text that shares most with others is the likeliest original of a group of edited copies.
    central = members.groupBy("node").agg(F.sum(F.col("size") * F.col("times")).alias("weight"))
    weighed = members.select("entry", "node", "n", "times").join(central, "node")
    centres = weighed.groupBy("entry").agg(F.max(F.struct("weight", "node", "n")).alias("centre"))
    first = weighed.join(centres, "entry").where(
        (F.col("node") != F.col("centre.node")) & _alike_in_size(F.col("n"), F.col("centre.n"), percent)).groupBy("node", "centre").agg(F.sum("times").alias("common")).groupBy("node").agg(
        F.max(F.struct("common", "centre")).alias("best")).select(F.col("best.centre.node").alias("a"), F.col("node").alias("b"))
    links = _verified(first, whole_sketches, compared, percent, size)
    joined = components(links)

    labelled = staged(members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("size", "times"), "labelled")
    split = labelled.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("entry")
    left = labelled.join(split, "entry").join(sketches.select("node", *parities), "node")
    others = left.select("entry", F.col("node").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"),
                         *(F.col(p).alias(f"other_{p}") for p in parities))
    apart = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in parities), F.lit(0))
    possible = (apart * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)) & _alike_in_size(F.col("n"), F.col("m"), percent)
    pairs = left.join(others, (left["entry"] == others["entry"]) & (F.col("component") < F.col("other")) & possible).select(
        F.col("node").alias("a"), "b").distinct()
    links = links.union(_verified(pairs, whole_sketches, compared, percent, size))

    groups = components(links)
    whole = sets.join(groups, "node", "left").withColumn(
        "own", F.when(F.col("n") > 0, F.coalesce("component", "node"))).select("doc_id", "n", "own")
    least = whole.where("own is not null").groupBy("own").agg(F.min("doc_id").alias("least"))
    return whole.join(least, "own", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
