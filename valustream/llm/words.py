"""Word hashes inside Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a worker keeps; the table is emptied when it is full.
REMEMBERED_WORDS = 100_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


_HASHES = _Hashes()


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, with A to Z in lower case.  Only ASCII white space separates words."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_hashes(text: str | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)
