"""Words of a text as 64-bit hashes, for work on word sequences in NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

# Distinct words remembered per Python worker, about 200 bytes each.
CACHED_WORDS = 100_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word, the same in every process."""
    hashes = _word_hashes()
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
