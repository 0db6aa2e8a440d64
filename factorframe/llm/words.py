"""Word and phrase hashes of whole texts, as numpy arrays.

Words are runs of bytes other than ASCII white space (space and \\t to \\r).
A word hashes to 64 bits; a phrase of n consecutive words hashes to a
polynomial of its word hashes, so all phrases of a text cost one pass
whatever n is.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Distinct words whose hashes one task keeps; beyond it the table starts anew. Longer words, such as
# whole texts without spaces, are hashed each time.
WORD_TABLE = 400_000
KEPT_BYTES = 64

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class WordHashes(dict):
    """64-bit hash of each word (bytes), computed on first use."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= KEPT_BYTES:
            if len(self) >= WORD_TABLE:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The text's words as UTF-8 bytes; ``lower`` turns A-Z into a-z. Null has none."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power(name: str, base: int, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        steps = np.full(max(size, 4096), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:size]


def phrase_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words starting at each position; empty if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power("up", _BASE, len(hashes)), out=sums[1:])
    return mixed((sums[n:] - sums[:count]) * _power("down", _BASE_INVERSE, count) + np.uint64(n))


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-word phrases; a shorter text is one phrase."""
    if not len(hashes):
        return np.zeros(0, np.uint64)
    return np.unique(phrase_hashes(hashes, min(n, len(hashes))))
