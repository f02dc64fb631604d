"""Word shingles as 64-bit hashes, for code that runs inside Spark's Python workers."""

from __future__ import annotations

import numpy as np
import xxhash

_CACHED_WORDS = 100_000
_WEIGHT = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    """Hash of each word seen lately; emptied when full, so its memory is bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """One hash per run of ``length`` words, in order; fewer words give one run, no words none."""
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(hashes) - length + 1) if len(hashes) else 0
    out = np.full(runs, min(length, len(hashes)), np.uint64)
    for i in range(min(length, len(hashes))):
        out = out * _WEIGHT + hashes[i : i + runs]
    out ^= out >> np.uint64(31)
    out *= _MIX
    out ^= out >> np.uint64(29)
    return out


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    return np.unique(shingle_hashes(words_of(text), length))
