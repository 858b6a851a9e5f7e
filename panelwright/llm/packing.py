"""Packs tokenised documents into training sequences of a fixed length.

Texts longer than a sequence are cut into full pieces and one shorter first
piece; all others stay whole. How many sequences hold which piece lengths
depends on the length histogram alone, which is small however large the corpus
is: a linear program over *configurations* (sets of lengths that fit into one
sequence) is solved approximately by multiplicative weights, where a knapsack
dynamic program finds the most valuable configuration under the current
weights. The fractional solution is rounded down, and best fit places the few
pieces that remain. Spark then numbers the pieces of each length and looks up
the place that belongs to each number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.staging import staged
from panelwright.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"

#: How often the knapsack prices configurations anew, and steps of the weights after each.
PRICINGS = 12
STEPS = 3000
#: Configurations times lengths from which no more are priced: with that many, sequences fill up completely.
MOST_CELLS = 1_500_000
#: Pieces of one length that one task numbers.
NUMBERED = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut into pieces of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty). ``with_ids`` adds the
    ids themselves as little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).encode(batch["text"]), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    own = ids[start:end].tobytes()
                    rows.append((doc, piece, start, end - start, zlib.crc32(own), own)[:5 + with_ids])
            columns = list(zip(*rows, strict=True)) or [[]] * (5 + with_ids)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=False)], names[:5 + with_ids])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, PIECES + ", ids binary" * with_ids)


def _fillings(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room, the worth of the most valuable multiset of lengths that fits, and its last length's position.

    An unbounded knapsack by dynamic programming; position -1 leaves one place free.
    """
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            worth = best[room - lengths[:n]] + values[:n]
            top = int(worth.argmax())
            if worth[top] > best[room]:
                best[room], choice[room] = worth[top], top
    return best, choice


def _content(choice: np.ndarray, lengths: np.ndarray, room: int) -> Counter:
    used: Counter = Counter()
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            used[int(lengths[choice[room]])] += 1
            room -= int(lengths[choice[room]])
    return used


def _covering(uses: np.ndarray, counts: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How often to use each of the given configurations (rows of ``uses``), and the worth of each length.

    Multiplicative weights: a length weighs the less, the better it is covered
    already. Every step uses the heaviest configuration so often that one of its
    lengths is covered once more.
    """
    times, covered = np.zeros(len(uses)), np.zeros(len(counts))
    share = uses / counts
    step = 1 / share.max(axis=1)
    rate = np.sqrt(2 * np.log(len(counts) + 1) * len(counts) / steps)
    worth = np.zeros(len(counts))
    for _ in range(steps):
        weights = np.exp(rate * (covered.min() - covered))
        value = share @ weights
        best = int(value.argmax())
        times[best] += step[best]
        covered += step[best] * share[best]
        worth += step[best] * weights / counts / weights.sum()
    return times / max(covered.min(), 1e-9), worth


def _by_program(left: dict[int, int], capacity: int) -> list[tuple[Counter, float]]:
    """The configuration program: configurations and how often to use each, so that every length is covered.

    Starts from each length with what fills its sequence best. The weights of
    each solution price the lengths, and the knapsack finds, again for each
    length, the configuration that they make most valuable.
    """
    lengths = np.array(sorted(left))
    counts = np.array([left[int(x)] for x in lengths], dtype=float)
    known: dict[frozenset, Counter] = {}
    worth = lengths / capacity
    times = np.zeros(0)
    for _ in range(PRICINGS):
        before = len(known)
        _, choice = _fillings(lengths, worth, capacity)
        for x in lengths:
            used = _content(choice, lengths, capacity - int(x)) + Counter([int(x)])
            known.setdefault(frozenset(used.items()), used)
        if len(known) == before:
            break
        found = list(known.values())
        uses = np.array([[used[int(x)] for x in lengths] for used in found], dtype=float)
        times, worth = _covering(uses, counts, STEPS)
        if len(known) * len(lengths) > MOST_CELLS:
            break
    return sorted(zip(found, times, strict=True), key=lambda x: -x[1])


def _rounded(program: list[tuple[Counter, float]], left: dict[int, int]) -> tuple[Counter, dict[int, int]]:
    """Uses each configuration a whole number of times, without the pieces that are used up; returns what remains."""
    plan: Counter = Counter()
    left = dict(left)
    for used, times in program:
        times = int(times + 1e-9)
        while times:
            used = Counter({x: min(n, left[x]) for x, n in used.items() if left[x]})
            if not used:
                break
            now = min(times, *(left[x] // n for x, n in used.items()))
            plan[tuple(sorted(used.elements(), reverse=True))] += now
            for x, n in used.items():
                left[x] -= n * now
            times -= now
    return plan, {x: n for x, n in left.items() if n}


def _best_fit(left: dict[int, int], capacity: int) -> Counter:
    """Longest piece first, each into the fullest sequence that still has room; sequences alike are handled together."""
    rooms: list[Counter] = [Counter() for _ in range(capacity + 1)]
    rooms[capacity][()] = sum(left.values())
    for length in sorted(left, reverse=True):
        todo, room = left[length], length
        while todo:
            if not rooms[room]:
                room += 1
                continue
            content, n = rooms[room].popitem()
            now = min(n, todo)
            if n > now:
                rooms[room][content] = n - now
            rooms[room - length][(*content, length)] += now
            todo -= now
            # A sequence that took one piece may take the next of this length too.
            room = max(length, min(room, room - length))
    return Counter({content: n for group in rooms for content, n in group.items() if content})


def plan_sequences(histogram: dict[int, int], capacity: int = 1024) -> list[tuple[tuple[int, ...], int]]:
    """How many sequences to fill with which piece lengths, using every piece of the histogram exactly once.

    The rounded solution of the program and plain best fit are both complete
    plans; the one with fewer sequences is taken.
    """
    left = {x: n for x, n in histogram.items() if n}
    full = Counter({(capacity,): left.pop(capacity)} if capacity in left else {})
    if not left:
        return sorted(full.items(), reverse=True)
    plan, rest = _rounded(_by_program(left, capacity), left)
    plan.update(_best_fit(rest, capacity))
    plan = min(plan, _best_fit(left, capacity), key=lambda p: sum(p.values()))
    return sorted((full + plan).items(), reverse=True)


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number, first sequence, offset): consecutive numbers fill the same slot of consecutive sequences."""
    rows, numbered, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, numbered[length], sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def numbered_per_length(pieces: DataFrame, most: int) -> DataFrame:
    """Adds ``number``: 0, 1, 2 ... within each length, whatever share of the pieces one length has.

    The pieces of a length are split by a hash of their document into shares of
    bounded size; each share is numbered on its own, after the shares before it.
    """
    shares = max(1, -(-most // NUMBERED))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = dealt.groupBy("length", "share").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).drop("count")
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32"))
    return dealt.withColumn("own", own).join(before, ["length", "share"]).withColumn(
        "number", F.col("before") + F.col("own") - 1).drop("share", "own", "before")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Gives every piece its sequence and its offset there; sequences are filled without gaps from 0.

    ``pieces`` is a written table as ``token_pieces`` describes it. Each row is
    placed, repeated rows and null ids included; an empty table stays empty.
    """
    histogram = {int(r[0]): int(r[1]) for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(histogram, capacity))
    keys = places[:, 0] << 48 | places[:, 1]
    numbered = numbered_per_length(pieces, max(histogram.values(), default=0))
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            row = places[np.searchsorted(keys, batch["length"].to_numpy() << 48 | number, side="right") - 1]
            columns = [batch[c] for c in names[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*pieces.columns, "number").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Tokenises, cuts and packs ``docs``: one row per piece with its place."""
    return pack(staged(token_pieces(docs, tokenizer, capacity, end_id, with_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: per ``sequence_id`` its ids in order (needs pieces packed ``with_ids``)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
