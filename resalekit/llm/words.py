"""Words and word shingles of whole batches of texts, as numpy arrays.

A word is a run of bytes other than the ASCII white space characters (space, tab,
line feed, vertical tab, form feed, carriage return). All texts of an Arrow batch
are handled in one pass over their joined UTF-8 bytes, so no Python object is made
per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# An odd multiplier has an inverse modulo 2**64, which makes the hash of any
# substring a difference of two prefix sums times a power of that inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, 1 << max(20, int(n).bit_length()))[:n]


def release_memory() -> None:
    """Give memory that arrays no longer need back to the system."""
    _power_table.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def releasing(stream: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function over batches release memory at the end of each task.

    Spark keeps Python workers for later tasks, also those of other stages, and what a
    worker still holds is missing there.
    """

    @wraps(stream)
    def run(batches: Iterator) -> Iterator:
        yield from stream(batches)
        release_memory()

    return run


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``max_bytes`` of text each, and one row at least.

    Working on one range at a time keeps the arrays of a batch of long texts small.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(texts):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield low, high
        low = high


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of ``texts`` and each text's start in them, then the end.

    A null text counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    moved = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return mix64(moved ^ (ends - starts).astype(np.uint64))


def sum_ranges(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums of ``values[bounds[i]:bounds[i + 1]]``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


@dataclass
class Words:
    """Words of a batch: ``bounds[i]:bounds[i + 1]`` are the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z turned into a-z."""
    return _LOWER[data]


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end, from which bytes are ``inside`` one.

    ``offsets`` has the start of each text and the end of the last; no word crosses one.
    """
    # A word starts where the byte before is white space or belongs to another text.
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside.copy()
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside.copy()
    edges = offsets[offsets < len(inside)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of ``texts``; ``lower`` turns A-Z into a-z first."""
    data, offsets = utf8_buffer(texts)
    if lower:
        data = lower_case(data)
    starts, ends = word_spans(~_SPACE[data], offsets)
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``size``-word shingles of each text, and their bounds.

    A text with fewer words has its whole sequence as one shingle, and a text
    without words has none. The hashes of a text are sorted.
    """
    h, counts = words.hashes, np.diff(words.bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(n)), n)
    first = np.concatenate([[0], np.cumsum(n)])
    at = words.bounds[text] + np.arange(len(text)) - first[text]
    end = words.bounds[text + 1] if len(text) else at
    out = np.zeros(len(text), np.uint64)
    for k in range(size):
        there = at + k < end
        word = np.where(there, h[np.minimum(at + k, len(h) - 1)] if len(h) else 0, 0).astype(np.uint64)
        out = mix64(out * np.uint64(_BASE) + word + there.astype(np.uint64))
    for low, high in zip(first[:-1], first[1:]):
        out[low:high].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    return out[new], np.concatenate([[0], np.cumsum(new)])[first]


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The joined runs ``values[starts[i]:starts[i] + sizes[i]]``."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
