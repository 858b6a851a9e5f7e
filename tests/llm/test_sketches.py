"""Parity sketches never overstate how far two shingle sets are apart."""

import numpy as np

from panelwright.llm.shingle_join import _least_difference, _sketches


def test_sketches_bound_the_difference():
    random = np.random.default_rng(3)
    pool = random.integers(0, 2**64, 9000, dtype=np.uint64)
    sets = [pool[:0], pool[:1], pool[:40], pool[2:44], pool[:5000], pool[300:5200], pool[4000:], pool[:5000]]
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    found = _sketches(np.concatenate(sets), rows, np.array([len(s) for s in sets])).to_pylist()
    for a, x in zip(sets, found):
        for b, y in zip(sets, found):
            apart = len(np.setxor1d(a, b))
            assert _least_difference(x, y) <= apart
            if not apart:
                assert x == y
    # Sets that share little are told apart although they are large.
    assert _least_difference(found[4], found[6]) > (5000 + 5000) * 25 // 175
