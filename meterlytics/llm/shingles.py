"""Word and n-gram hashes of texts, as numpy arrays inside Spark tasks.

Words are maximal runs without ASCII white space. Hashes are 64-bit, depend
only on the words, and agree on every executor.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

#: Text that a task turns into arrays at once.
SLICE_BYTES = 4 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(text: str | None, fold_case: bool = False) -> np.ndarray:
    """One hash per word of the whole text; ``fold_case`` lower-cases A-Z first."""
    data = (text or "").encode("utf-8")
    words = (data.lower() if fold_case else data).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * _SPREAD
    return values ^ (values >> np.uint64(29))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word's position."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    total = words[:count].copy()
    for shift in range(1, size):
        total = total * _STEP + words[shift:shift + count]
    return mix(total)


def _return_memory() -> None:
    """Hand freed memory back to the system, where the executor's JVM shares it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        ctypes.CDLL(None).malloc_trim(0)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of bounded text size; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield slice(start, stop)
        _return_memory()
        start = stop
