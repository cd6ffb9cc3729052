"""Words and word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
_FACTORS = np.random.default_rng(11).integers(0, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEPT = 1 << 16


class WordHashes(dict):
    """Hash of each word, computed once while the word stays among those remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and all else kept."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of the whole text.

    A text of one to four words has one shingle, all its words; a text without
    words has none.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    if len(h) < WIDTH:
        mixed = (h * _FACTORS[: len(h)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(h))
    else:
        n = len(h) - WIDTH + 1
        mixed = h[:n] * _FACTORS[0]
        for k in range(1, WIDTH):
            mixed += h[k : n + k] * _FACTORS[k]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))
