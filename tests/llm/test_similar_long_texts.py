"""Long texts right at the limit of similarity, where only a share of the segments is indexed."""

import numpy as np

from panelwright.llm.shingle_join import allocate, similar_documents


def test_long_texts_at_the_limit_are_linked_and_others_not(spark):
    rng = np.random.default_rng(3)

    def words(n):
        return [f"w{x}" for x in rng.integers(0, 1 << 60, n)]

    docs, expected = [], {}
    for i in range(0, 120, 3):
        text = words(900)
        # 900 words are 896 shingles. Of 772 common words 768 remain: 768 / (2 * 896 - 768) is 75% exactly.
        docs += [(i, " ".join(text)), (i + 1, " ".join(text[:772] + words(128))), (i + 2, " ".join(words(129) + text[129:]))]
        expected |= {i: i, i + 1: i, i + 2: i + 2}
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_entries_of_a_set_do_not_grow_with_it():
    entries = []
    for number in range(16, 26):
        band = allocate(number, 75, 0.1, 10.0)
        entries.append(band.indexed * (band.largest / 3 + band.spare))
    assert max(entries) < 1.1 * min(entries)
