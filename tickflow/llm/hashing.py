"""Word and shingle hashes, vectorised with NumPy for use inside Spark tasks.

Words are runs of characters other than ASCII white space; only A-Z are
lower-cased, so a text's words do not depend on a locale.
"""

from __future__ import annotations

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash for each word of a UTF-8 text."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring words."""
    n = len(words) - width + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(width if n > 0 else 0):
        total = mix(total * STEP + words[i : i + n])
    return total


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles.

    A text with fewer words has its whole word sequence as the only shingle; a
    text without words has none.
    """
    words = word_hashes(text)
    return distinct(windows(words, min(width, len(words)))) if len(words) else words
