"""Hashes of words and of runs of words, for Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

# Stands after the last word of a text; no word is empty.
END = xxhash.xxh3_64_intdigest(b"")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, A-Z lower-cased."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), "uint64")


def texts_of_hashes(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of several texts, each text followed by END, and where each text's END is."""
    hashes = [part for text in texts for part in (word_hashes(text or b""), np.array([END], "uint64"))]
    lengths = [len(words) + 1 for words in hashes[::2]]
    return np.concatenate([*hashes, np.array([], "uint64")]), np.cumsum(np.array(lengths, "int64")) - 1


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, from the hashes of the words."""
    runs = np.zeros(max(0, len(hashes) - size + 1), "uint64")
    for i in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * _FACTOR + hashes[i:i + len(runs)]
    return runs
