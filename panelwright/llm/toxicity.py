"""A toxicity classifier that does not blame texts for the groups they mention.

Labelled texts teach a logistic regression over the words that tell toxic from
other texts. Classifiers of this kind come to treat identity terms as a sign of
toxicity, because abuse names its targets. So every labelled text that mentions
a group is also read with the term swapped for others of its kind, a neutral
one included, and the fit is penalised for every change of the score that such
a swap causes.

The fit uses a bounded sample of labelled rows; scoring reads all texts whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.words import BARE, signed, span_hashes, text_blocks, word_spans

#: Labelled rows that the classifier is fitted on, at most: those with the smallest hash of their id.
SAMPLE = 20_000
#: Words and stems that the classifier weighs, besides the identity terms.
FEATURES = 600
#: Bytes at the beginning of a longer word that stand for its inflected forms.
STEM = 4
#: Texts that must have a word before it can be one of them.
LEAST_TEXTS = 5
#: Weight of a score change by a swap, against an error on a labelled text.
SWAP_PENALTY = 10.0

#: Terms that can stand for one another in a sentence; the first of each line is neutral.
IDENTITY_TERMS = [
    "people muslims christians jews hindus buddhists atheists catholics protestants",
    "religious muslim christian jewish hindu buddhist atheist catholic protestant",
    "local black white asian african american european arab hispanic latino indigenous",
    "person man woman boy girl",
    "adults men women boys girls",
    "single gay lesbian bisexual transgender straight queer",
    "resident immigrant refugee foreigner migrant",
    "residents immigrants refugees foreigners migrants",
    "young old elderly disabled blind deaf",
]


@dataclass(frozen=True)
class Classifier:
    """Weights of word hashes (sorted), and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; null and empty texts have the bias alone."""
        out = np.zeros(len(texts))
        for first, rows, features, n in _present(texts, self.words):
            out[first:first + n] = np.bincount(rows, weights=self.weights[features], minlength=n)
        return 1 / (1 + np.exp(-(out + self.bias)))


@cache
def _identity_hashes() -> np.ndarray:
    """Identity terms have no stems: a stem would carry their blame around the penalty."""
    return np.concatenate([word_hash(line.split()) for line in IDENTITY_TERMS])


def _words_and_stems(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Block by block: first row, then row in the block and hash of each word and of each longer word's stem, and the number of rows."""
    for first, data, offsets in text_blocks(texts):
        starts, ends, own = word_spans(data, offsets, BARE)
        hashes = span_hashes(data, starts, ends)
        rows = np.repeat(np.arange(len(own) - 1), np.diff(own))
        long = (ends - starts > STEM) & ~np.isin(hashes, _identity_hashes())
        stems = ~span_hashes(data, starts[long], starts[long] + STEM)
        yield first, np.concatenate([rows, rows[long]]), np.concatenate([hashes, stems]), len(own) - 1


def _present(texts: pa.Array, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Which of the sorted ``words`` each text has: first row, rows in the block, positions among the words."""
    for first, rows, hashes, n in _words_and_stems(texts):
        if not len(words):
            yield first, np.zeros(0, np.int64), np.zeros(0, np.int64), n
            continue
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        hit = words[at] == hashes
        pairs = np.unique(rows[hit] * len(words) + at[hit])
        yield first, pairs // len(words), pairs % len(words), n


def word_hash(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return span_hashes(data, np.concatenate([[0], ends[:-1]]), ends)


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of texts the number of toxic and other texts that have each word."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for first, rows, hashes, n in _words_and_stems(batch["text"]):
            order = np.lexsort((rows, hashes))
            rows, hashes = rows[order], hashes[order]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
            found, at = np.unique(hashes[new], return_inverse=True)
            bad = np.bincount(at, weights=toxic[first:first + n][rows[new]], minlength=len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [signed(found), pa.array(bad), pa.array(np.bincount(at, minlength=len(found)) - bad)], ["word", "toxic", "other"])


def _feature_rows(words: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, features, n in _present(batch["text"], words):
                cuts = np.searchsorted(rows, np.arange(n + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(first, n), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(features, pa.int32()))],
                    ["toxic", "features"])

    return run


def _swaps(x: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    """For every text and identity term in it, how the features change for each term that could stand in its place."""
    changes = []
    for group in groups:
        for term in group[1:]:
            n = x[:, term].sum()
            for other in group[group != term] if n else []:
                change = np.zeros(x.shape[1])
                change[term] = -1
                if other != group[0]:  # the neutral term says nothing, so that a group cannot carry blame together
                    change[other] = 1
                changes.append(change * np.sqrt(n / (len(group) - 1)))
    return np.array(changes).reshape(-1, x.shape[1])


def fit(x: np.ndarray, y: np.ndarray, groups: list[np.ndarray], swap_penalty: float = SWAP_PENALTY) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method; the penalty of swaps is quadratic in the change of the log-odds."""
    swaps = _swaps(x, groups)
    swaps = np.column_stack([swaps, np.zeros(len(swaps))])
    penalty = np.eye(x.shape[1] + 1) * 0.1 + swap_penalty * swaps.T @ swaps
    penalty[-1, -1] = 1e-6
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(20):
        slope, curve = penalty @ weights, penalty.copy()
        for at in range(0, len(x), 4000):
            part = np.column_stack([x[at:at + 4000], np.ones(len(x[at:at + 4000]), np.float32)])
            p = 1 / (1 + np.exp(-np.clip(part @ weights, -30, 30)))
            slope += part.T @ (p - y[at:at + 4000])
            spread = np.sqrt(np.maximum(p * (1 - p), 1e-6)).astype(np.float32)
            curve += (spread[:, None] * part).T @ (spread[:, None] * part)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fits a classifier on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    Rows with a null id, label or text teach nothing. Without any labelled text
    every score is 0.5.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).toPandas()
    terms = [word_hash(line.split()) for line in IDENTITY_TERMS]
    if sample.empty:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    # At most SAMPLE ids, so this side can always be sent to all tasks.
    chosen = F.broadcast(spark.createDataFrame(sample.astype({"doc_id": "int64", "toxic": "int32"}), "labelled long, toxic int"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        chosen, F.col("doc_id") == F.col("labelled")).where("text is not null").select("text", "toxic").repartition(
        spark.sparkContext.defaultParallelism * 2).persist()
    counts = texts.mapInArrow(_word_rows, "word long, toxic long, other long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(f"toxic + other >= {LEAST_TEXTS}")
    n_toxic = max(1, int(sample["toxic"].sum()))
    n_other = max(1, len(sample) - n_toxic)
    share = (F.col("toxic") + F.col("other")) / len(sample)
    strength = F.abs(F.col("toxic") / n_toxic - F.col("other") / n_other) / F.sqrt(share * (1 - share) + 1e-9)
    telling = [r[0] for r in counts.orderBy(strength.desc(), "word").limit(FEATURES).select("word").collect()]
    words = np.unique(np.concatenate([np.array(telling, dtype=np.int64).view(np.uint64), *terms]))
    rows = texts.mapInArrow(_feature_rows(words), "toxic int, features array<int>").toArrow()
    texts.unpersist()
    x = np.zeros((len(rows), len(words)), dtype=np.float32)
    for row, features in enumerate(rows["features"].to_pylist()):
        x[row, features] = 1
    weights, bias = fit(x, rows["toxic"].to_numpy().astype(float), [np.searchsorted(words, t) for t in terms])
    return Classifier(words, weights, bias)


def toxicity_scores(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every row, whatever its text."""
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.scores(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double, predicted int")
