"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Unit vectors at a cosine of ``threshold`` or more lie close together, so their
projections on a random direction fall into one narrow window around the
query's projection, while those of unrelated vectors mostly do not. Projections
are sorted into cells, several at a time, to bring candidates together; each
pair that meets counts in how many of all projections the two collide, and
pairs with enough collisions are compared exactly in double precision. Cells,
windows and the count follow from the threshold and the number of vectors, so
that a pair at the threshold is missed with a probability of about ``MISSED``.

Equal vectors are one node from the start. A crowded cell is dealt into parts
of bounded size, and every pair of parts is a task of its own, which returns
counts and a spanning forest of its links, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.components import components
from panelwright.llm.staging import staged

MISSED = 0.01
#: Vectors of a cell that meet in one task.
PART = 1024
#: Projections whose collisions are counted.
COUNTED = 24

_SEED = 7


class Projections:
    """Random directions for vectors of one length, and the windows that suit the threshold and the number of vectors."""

    def __init__(self, length: int, n: int, threshold: float) -> None:
        near = math.sqrt(max(1e-12, 2 - 2 * threshold))
        self.cell = 3 * near
        # A cell this wide holds two vectors at the threshold with probability `kept`, two unrelated ones with `met`.
        kept, met = 1 - math.sqrt(2 / math.pi) / 3, min(0.9, self.cell / (2 * math.sqrt(math.pi)))
        self.at_once = max(1, math.ceil(math.log(max(1.0, n / PART)) / -math.log(met)))
        self.tables = math.ceil(math.log(MISSED / 2) / math.log(1 - kept ** self.at_once))
        self.window = 1.5 * near
        hit = math.erf(1.5 / math.sqrt(2))
        share, self.least = 0.0, 0
        for k in range(COUNTED + 1):
            share += math.comb(COUNTED, k) * hit ** k * (1 - hit) ** (COUNTED - k)
            if share > MISSED / 2:
                self.least = k
                break
        rng = np.random.default_rng(_SEED)
        self.directions = rng.standard_normal((length, max(COUNTED, self.tables * self.at_once)))
        self.shifts = rng.uniform(0, self.cell, self.tables * self.at_once)
        self.factors = rng.integers(1, 2**62, self.at_once, dtype=np.int64) | 1

    def cells(self, projected: np.ndarray) -> np.ndarray:
        """Per vector and table the number of its cell."""
        places = np.floor((projected[:, :len(self.shifts)] + self.shifts) / self.cell).astype(np.int64)
        return (places.reshape(len(projected), self.tables, self.at_once) * self.factors).sum(axis=2)


def _unit(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), dtype="<f8").reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pack(batches):
    """Keeps vectors that have a direction, as bytes."""
    for batch in batches:
        ids, packed = [], []
        for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist(), strict=True):
            if vector and None not in vector:
                x = np.array(vector, dtype="<f8")
                if np.isfinite(x).all() and x.any():
                    ids.append(vec_id)
                    packed.append((x + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "vector"])


def _to_cells(plan):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = plan.value.cells(_unit(batch["vector"].to_pylist()) @ plan.value.directions)
            at = np.repeat(np.arange(len(cells)), plan.value.tables)
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(pa.array(at)), pa.array(np.tile(np.arange(plan.value.tables), len(cells))), pa.array(cells.reshape(-1))],
                ["node", "table", "cell"])

    return run


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one connected by the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(plan, threshold: float):
    """Links within one pair of parts: rows (node, other, copies): a node's linked copies, and links (other is not null) that span them."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        which, first, second = table["table"][0].as_py(), table["low"][0].as_py(), table["high"][0].as_py()
        nodes, copies, part = (table[c].to_numpy() for c in ("node", "copies", "part"))
        unit = _unit(table["vector"].to_pylist())
        projected = unit @ plan.value.directions
        cells, counted = plan.value.cells(projected), projected[:, :COUNTED].astype(np.float32)
        left = np.flatnonzero(part == first)
        right = left if first == second else np.flatnonzero(part == second)
        hits = np.zeros((len(left), len(right)), dtype=np.int8)
        for k in range(COUNTED):
            hits += np.abs(counted[left, k][:, None] - counted[right, k]) <= plan.value.window
        i, j = np.nonzero(hits >= plan.value.least)
        i, j = left[i], right[j]
        if first == second:
            i, j = i[i < j], j[i < j]
        for at in range(which):  # a pair that met in an earlier table was counted there
            fresh = cells[i, at] != cells[j, at]
            i, j = i[fresh], j[fresh]
        close = np.concatenate([np.zeros(0, bool), *(
            np.einsum("ij,ij->i", unit[i[k:k + 100_000]], unit[j[k:k + 100_000]]) >= threshold for k in range(0, len(i), 100_000))])
        i, j = i[close], j[close]
        linked = np.bincount(i, weights=copies[j], minlength=len(nodes)) + np.bincount(j, weights=copies[i], minlength=len(nodes))
        some = np.flatnonzero(linked)
        root = _forest(i, j, len(nodes))[some]
        return pa.table({"node": nodes[some], "other": nodes[root], "copies": linked[some].astype(np.int64)})

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links vectors with a cosine of at least ``threshold``.

    ``vectors`` needs ``vec_id`` and ``embedding`` (numbers, all of one length).
    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest ``vec_id`` reachable, itself included)
    and ``kept`` (whether it is that one). Null, empty and zero vectors and those
    with null or non-finite components link with nothing. ``vec_id`` should be
    unique; rows without one are returned unlinked. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    valid = staged(rows.where("vec_id is not null").mapInArrow(_pack, "vec_id long, vector binary"), "vectors")
    nodes = staged(valid.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    n, length = nodes.agg(F.count("*"), F.max(F.length("vector"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    plan = spark.sparkContext.broadcast(Projections(length // 8, n, threshold))
    cells = staged(nodes.select("node", "vector").mapInArrow(_to_cells(plan), "node long, table long, cell long"), "cells")
    parts = cells.groupBy("table", "cell").agg(F.ceil(F.count("*") / PART).alias("parts"), F.count("*").alias("size")).where("size > 1").drop("size")
    dealt = cells.join(parts, ["table", "cell"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    meeting = dealt.select("table", "cell", "node", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    found = staged(meeting.join(nodes, "node").groupBy("table", "cell", "low", "high").applyInArrow(
        _compare(plan, threshold), "node long, other long, copies long"), "links")
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("copies").alias("linked"))
    known = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    linked = valid.join(known, "vector").select(F.col("vec_id").alias("of"), "n_links", "component").dropDuplicates(["of"])
    return rows.join(linked, F.col("vec_id") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))
