"""Collocations against counts by definition. Texts are made up."""

import random
import re
from collections import Counter, defaultdict

from panelwright.llm.collocations import collocations


def by_definition(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in range(1, 6):
                counts[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= min_count]
        covered = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        rows = []
        for p in candidates:
            if p not in covered:
                score, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_collocations_equal_those_by_definition(spark):
    rng = random.Random(8)
    fixed = ["new york city", "as soon as possible", "é ü", "Red  Tape", "of the", "x"]
    rows = []
    for _ in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(0, 80))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\x0b"]) for w in words)
        rows.append((rng.choice(["en", "de", None, "und"]), text))
    rows += [("en", None), ("en", ""), (None, " .. "), ("fr", "seul"), ("en", "again and again " * 30_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, size int, phrase string").repartition(5)
    for min_count, top in ((3, 10_000), (20, 15)):
        got = sorted(tuple(r) for r in collocations(docs, min_count, top).collect())
        assert got == by_definition(rows, min_count, top) and len(got) >= 20


def test_no_documents(spark, no_docs):
    assert collocations(no_docs).count() == 0
