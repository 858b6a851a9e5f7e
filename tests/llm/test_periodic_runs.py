"""Periodic runs against a plain comparison of all periods. Texts are made up."""

import hashlib
import random
import re

import numpy as np

from panelwright.llm.periodic_runs import find_runs, periodic_runs, run_digests


def runs_by_definition(words):
    """Every period and every stretch, shortest period first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive(rng, n, letters):
    """Random words with stretches repeated, some with a slip."""
    words = [rng.choice(letters) for _ in range(n)]
    for _ in range(rng.randint(0, 4)):
        q, at = rng.randint(1, max(1, n // 4)), rng.randrange(n)
        for i in range(at + q, min(n, at + q * rng.randint(3, 7) + rng.randint(0, q))):
            words[i] = words[i - q]
        if rng.random() < 0.3:
            words[rng.randrange(n)] = "slip"
    return words


def test_runs_equal_those_by_definition():
    rng = random.Random(3)
    texts = [repetitive(rng, rng.randint(1, 300), rng.choice(["ab", "abcdef", [f"w{i}" for i in range(500)]])) for _ in range(700)]
    code = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    words = np.array([code[w] for t in texts for w in t], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found = find_runs(words, first)
    own = np.searchsorted(found[:, 0], first)
    for i, text in enumerate(texts):
        got = [(s - first[i], n, q) for s, n, q in found[own[i]:own[i + 1]].tolist()]
        assert got == runs_by_definition(text), text
    assert len(found) > 500


def test_whole_texts_and_odd_rows(spark, no_docs):
    rng = random.Random(4)
    long = [f"w{i}" for i in range(5000)] * 5
    rows = [(i, "  ".join(repetitive(rng, 60, "abc"))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "a a a a a"), (104, "A a " * 5), (105, "a\nb\ta b a b a b"), (105, "x " * 6),
             (None, "é é é é é é ü"), (106, " ".join(long))]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, period int, runs string").repartition(2)
    found = periodic_runs(docs)
    got = sorted((r["doc_id"] or -1, [tuple(x) for x in r["runs"]], r["collapsed"], r["n_words"]) for r in found.collect())
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 25_000, 5000)] if doc_id == 106 else runs_by_definition(words)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        expected.append((doc_id or -1, runs, " ".join(kept), len(words)))
    assert got == sorted(expected)
    digests = {r["doc_id"]: r for r in run_digests(found).collect()}
    assert digests[104][1:6] == (1, 0, 10, 2, 5000)
    assert digests[104]["runs_sha256"] == hashlib.sha256(b"0,10,2\n").hexdigest()
    assert digests[100][1:6] == (0, None, None, None, None) and digests[100]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(no_docs).count() == 0
