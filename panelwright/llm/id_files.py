"""Token-id files: documents as Huffman-coded ids, a fraction of their size as plain integers.

Format: a folder with two Parquet tables.

``code``
    ``token_id``, ``bits``: the length of each id's code word. The words
    themselves follow from the lengths (canonical code: ids in order of length,
    then id, get consecutive words), at most ``MOST_BITS`` bits long.
``documents``
    One independently readable block per document, in ascending ``doc_id``
    order (null first) over the files' ``part`` numbers: ``doc_id``, ``start``
    (ids of the part's documents before it), ``n_tokens``, ``code`` (the code
    words, highest bit first) and ``checkpoints`` (the bit offset of every
    ``EVERY``-th id, little-endian unsigned 64-bit). Reading can begin at any
    checkpoint, so all stretches of all blocks are decoded side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.staging import staged
from panelwright.llm.tokens import encoder

MOST_BITS = 16
EVERY = 512

#: Ids that are encoded or decoded at a time.
_AT_ONCE = 4_000_000


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Code word lengths of the shortest prefix code within ``most_bits`` (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    most_bits = max(most_bits, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    packages, is_leaf = np.zeros(0, dtype=np.int64), []
    for _ in range(most_bits):
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        is_leaf.append(by_weight < len(leaves))
        merged = merged[by_weight]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2]
    taken = 2 * len(leaves) - 2
    for level in reversed(is_leaf):
        n = int(level[:taken].sum())
        lengths[order[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_code(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words by id; and for every ``max(lengths)`` next bits, the id they begin with and its length."""
    width = int(lengths.max(initial=1))
    ids = np.flatnonzero(lengths)
    ids = ids[np.lexsort((ids, lengths[ids]))]
    spans = 1 << (width - lengths[ids])
    ends = np.cumsum(spans)
    words = np.zeros(len(lengths), dtype=np.uint64)
    words[ids] = (ends - spans) >> (width - lengths[ids])
    filler = (1 << width) - int(ends[-1] if len(ends) else 0)
    table = np.concatenate([np.repeat(ids, spans), np.zeros(filler, dtype=np.int64)])
    return words, table, np.maximum(lengths[table], 1)


def encode_ids(ids: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' code words in a row, and the bit offset of every ``EVERY``-th."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    at = ends - bits
    placed = words[ids] << (np.uint64(40) - (bits + (at & 7)).astype(np.uint64))
    first, size = at >> 3, (int(ends[-1]) + 7 >> 3 if len(ids) else 0)
    out = np.zeros(size + 5)
    for i in range(5 if lengths.max(initial=0) > 25 else 4):
        part = (placed >> np.uint64(32 - 8 * i)) & np.uint64(255)
        out += np.bincount(first + i, weights=part, minlength=size + 5)
    return out[:size].astype(np.uint8).tobytes(), at[::EVERY]


def decode_blocks(codes: list[bytes], checkpoints: list[bytes], n_tokens: np.ndarray, table: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The ids of each block; all stretches between checkpoints advance together, one table look-up an id."""
    width = int(len(table)).bit_length() - 1
    data = np.frombuffer(b"".join(codes) + bytes(8), dtype=np.uint8).astype(np.int64)
    window = data[:-4] << 32 | data[1:-3] << 24 | data[2:-2] << 16 | data[3:-1] << 8 | data[4:]
    base = np.concatenate([[0], np.cumsum([len(c) for c in codes])]) * 8
    marks = [np.frombuffer(c, dtype="<u8").astype(np.int64) for c in checkpoints]
    lanes = np.array([len(m) for m in marks], dtype=np.int64)
    bit = np.concatenate([np.zeros(0, np.int64), *marks]) + np.repeat(base[:-1], lanes)
    ids = np.zeros((len(bit), EVERY), dtype=np.uint32)
    limit = len(window) * 8 - 1
    for step in range(min(EVERY, int(n_tokens.max(initial=0)))):
        ahead = window[bit >> 3] >> (40 - width - (bit & 7)) & ((1 << width) - 1)
        ids[:, step] = table[ahead]
        bit = np.minimum(bit + sizes[ahead], limit)
    first = np.concatenate([[0], np.cumsum(lanes)])
    for i, n in enumerate(n_tokens):
        yield ids[first[i]:first[i + 1]].reshape(-1)[:n]


def _encode_texts(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.append(ids, np.uint32(end_id)).astype("<u4") for ids in encoder(tokenizer).encode(batch["text"])]
            # Equal bytes of all ids lie together, which compresses better than id after id.
            planes = [x.view(np.uint8).reshape(-1, 4).T.tobytes() for x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(planes, pa.binary())], ["doc_id", "planes"])

    return run


def _ids(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(-1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for planes in batch["planes"].to_pylist():
            own = np.bincount(_ids(planes))
            if len(own) > len(total):
                total, own = own.astype(np.int64), total
            total[:len(own)] += own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token_id", "n"])


def write_id_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encodes every whole text of ``docs`` (null: empty), each closed by ``end_id``, into a new ``folder``.

    Repeated ``doc_id`` values are kept, one block each; an empty table gives
    empty files. Texts are tokenised once; the code comes from the counts of
    all ids.
    """
    spark = docs.sparkSession
    ids = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                 .mapInArrow(_encode_texts(tokenizer, end_id), "doc_id long, planes binary"), "ids")
    counted = ids.select("planes").mapInArrow(_count, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([r[0] for r in counted], default=0) + 1, dtype=np.int64)
    for token_id, n in counted:
        counts[token_id] = n
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "token_id long, bits int").coalesce(1).write.parquet(f"{folder}/code")
    words = canonical_code(lengths)[0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes, codes, marks = [], [], []
            for planes in batch["planes"].to_pylist():
                own = _ids(planes)
                code, at = encode_ids(own, words, lengths)
                sizes.append(len(own))
                codes.append(code)
                marks.append(at.astype("<u8").tobytes())
            ends = before + np.cumsum(sizes, dtype=np.int64)
            starts = ends - np.array(sizes, dtype=np.int64)
            before = int(ends[-1]) if sizes else before
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sizes), part, dtype=np.int32)), batch["doc_id"], pa.array(starts), pa.array(sizes, pa.int64()),
                 pa.array(codes, pa.binary()), pa.array(marks, pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "code", "checkpoints"])

    # Ranges are drawn before encoding, since Spark reads the ids' table twice to find them.
    ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, "part int, doc_id long, start long, n_tokens long, code binary, checkpoints binary").write.option(
        "compression", "none").parquet(f"{folder}/documents")


def read_id_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decodes the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``ids_crc32`` is
    their checksum; ``with_ids=False`` leaves ``ids`` out.
    """
    code = spark.read.parquet(f"{folder}/code").collect()
    lengths = np.zeros(max([r["token_id"] for r in code], default=0) + 1, dtype=np.int64)
    for r in code:
        lengths[r["token_id"]] = r["bits"]
    _, table, sizes = canonical_code(lengths)
    blocks = spark.read.parquet(f"{folder}/documents")
    before, total = {}, 0
    for part, n in sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect()):
        before[part], total = total, total + n
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:4 + with_ids]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens = batch["n_tokens"].to_numpy()
            ends = np.cumsum(n_tokens)
            first = 0
            while first < len(ends):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + _AT_ONCE)))
                own = batch.slice(first, last - first)
                ids = [x.astype("<u4").tobytes() for x in decode_blocks(
                    own["code"].to_pylist(), own["checkpoints"].to_pylist(), n_tokens[first:last], table, sizes)]
                starts = own["start"].to_numpy() + np.array([before[p] for p in own["part"].to_pylist()], dtype=np.int64)
                columns = [own["doc_id"], pa.array(starts), own["n_tokens"], pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * with_ids, names)
                first = last

    return blocks.select("part", "doc_id", "start", "n_tokens", "code", "checkpoints").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
