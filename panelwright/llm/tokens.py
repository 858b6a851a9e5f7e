"""Token ids of Arrow text columns by a tokenizers file of byte-level BPE.

Byte-level BPE never merges across the end of a run of non-space characters,
nor from an ASCII letter to ASCII punctuation. Texts are therefore cut there,
and each distinct piece is encoded once and looked up afterwards: corpora
repeat most of their words, so this takes a fraction of the time and returns
the same ids. Texts with white space beyond ASCII or with the name of an added
token, such as an end mark, are encoded as a whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelwright.llm.words import text_blocks

#: Distinct pieces that a Python worker remembers; more are encoded again when met again.
REMEMBERED = 300_000

_WIDE_SPACE = "[\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_CLASS = np.zeros(256, dtype=np.uint8)  # 1 white space, 2 ASCII letter, 3 part of a wider character
_CLASS[[9, 10, 11, 12, 13, 32]] = 1
_CLASS[65:91] = _CLASS[97:123] = 2
_CLASS[128:] = 3


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes text columns with one tokenizer file, remembering the pieces it has met.

    The ids are those of the tokenizer's plain call: the name of an added token in a text gives that token.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        names = [re.escape(x.content) for x in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([_WIDE_SPACE, *names])
        self._known: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in encoded]

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        known = self._known
        found = [known.get(x) for x in pieces]
        missing = [i for i, x in enumerate(found) if x is None]
        for i, ids in zip(missing, self._encode([pieces[i] for i in missing]), strict=True):
            found[i] = ids
            if len(known) < REMEMBERED:
                known[pieces[i]] = ids
        return found

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = _CLASS[data]
        before, after = kind[:-1], kind[1:]
        cut = ((after == 1) & (before != 1)) | ((before == 2) & (after == 0))
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        cut[edges - 1] = True
        bounds = np.concatenate([[0], np.flatnonzero(cut) + 1, [len(data)]]).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        ids = self._piece_ids(coded.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        start = np.concatenate([[0], np.cumsum(size)])
        which = coded.indices.to_numpy()
        n = size[which]
        ends = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(start[which] - ends[:-1], n) + np.arange(ends[-1])
        return np.frombuffer(b"".join(ids), np.uint32)[at], ends[np.searchsorted(bounds, offsets)]

    def encode(self, texts: pa.Array):
        """Yields the ids of each text in order (null: no ids)."""
        whole = pc.fill_null(pc.match_substring_regex(texts, self._whole), False).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_blocks(texts):
            n = len(offsets) - 1
            if not len(data):
                yield from (np.zeros(0, np.uint32) for _ in range(n))
                continue
            ids, own = self._block(data, offsets)
            for i in range(n):
                if whole[first + i]:
                    yield np.frombuffer(self._encode([bytes(data[offsets[i]:offsets[i + 1]]).decode()])[0], np.uint32)
                else:
                    yield ids[own[i]:own[i + 1]]


@cache
def encoder(path: str) -> TokenEncoder:
    """The worker's own encoder for a file, kept between tasks."""
    return TokenEncoder(path)


