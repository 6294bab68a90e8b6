"""Sets of word n-grams as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_MAX_WORDS = 200_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63,
                     0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93], dtype=np.uint64)


class _WordHashes(dict):
    """The hash of each word, computed when it is first met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_set(text: str | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct ``n``-word shingles of a text, with A-Z in lower case.

    Words are parted by ASCII white space. A text of fewer words is one shingle, and one
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width, size = min(n, len(words)), max(1, len(words) - n + 1)
    mixed = np.full(size, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ codes[i:i + size]) * _FACTORS[i % len(_FACTORS)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)
