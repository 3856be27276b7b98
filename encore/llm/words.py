"""Words of whole texts as numpy arrays: boundaries, 64-bit word hashes and hashes of word windows.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage
return. All functions work on an Arrow batch at once, so no Python code runs per word. Hashes depend
on the words alone: every task on every machine gives the same word the same hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Hashes are polynomials modulo this prime, taken at two points each: texts can be made up whose polynomials agree
#: modulo a power of two whatever the point is.
PRIME = 2**31 - 1
_BYTE_POINTS, _WORD_POINTS = (1_281_703_423, 962_514_701), (731_882_137, 2_005_193_861)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, PRIME, (2, 256), dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Texts are handled in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 500_000

_powers: dict[int, np.ndarray] = {}


def _folded(x: np.ndarray) -> np.ndarray:
    """Smaller numbers with the same remainders."""
    return (x & np.uint64(PRIME)) + (x >> np.uint64(31))


def _powers_of(point: int, n: int) -> np.ndarray:
    """point ** 0 .. point ** (n - 1), modulo the prime; kept for the next slice."""
    have = _powers.get(point)
    if have is None or len(have) < n:
        have, wanted = np.ones(1, dtype=np.uint32), max(n, 1 << 16)
        while len(have) < wanted:
            more = have[: wanted - len(have)] * np.uint64(pow(point, len(have), PRIME)) % np.uint64(PRIME)
            have = np.concatenate([have, more.astype(np.uint32)])
        if n <= 4 * SLICE_BYTES:
            _powers[point] = have
    return have[:n]


def _run_values(values: np.ndarray, point: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The polynomial of each run ``values[start[i]:stop[i]]``, of values below the prime."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_folded(values * _powers_of(point, n)), out=sums[1:])
    back = _powers_of(pow(point, -1, PRIME), n + 1)
    return _folded(_folded(sums[stop] - sums[start])) * back[start] % np.uint64(PRIME)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of texts; word ``i`` is ``data[start[i]:end[i]]``, text ``r`` owns the words
    ``first[r]:first[r + 1]`` and the bytes ``offsets[r]:offsets[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        low, high = (
            _run_values(values[self.data], point, start, end) for values, point in zip(_BYTE_VALUES, _BYTE_POINTS, strict=True)
        )
        return _joined(low, high, end - start)

    def digests(self, start: np.ndarray, stop: np.ndarray, key: bytes) -> np.ndarray:
        """A keyed cryptographic hash of the words ``start[i]:stop[i]`` for each ``i``, whatever is between them."""
        sizes = self.end - self.start + 1
        begins = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.start - begins[:-1], sizes) + np.arange(begins[-1])
        plain = np.append(self.data, np.uint8(32))[source]
        plain[begins[1:] - 1] = 32
        text = memoryview(plain)
        found = [digest_of(text[a:b], key) for a, b in zip(begins[start].tolist(), begins[stop].tolist(), strict=True)]
        return np.frombuffer(b"".join(found), dtype=np.int64)

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)


def digest_of(text: bytes | memoryview, key: bytes) -> bytes:
    """Eight bytes that nobody can foresee without the key."""
    return hashlib.blake2b(text, digest_size=8, key=key).digest()


def _joined(low: np.ndarray, high: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return mix(mix(low | (high << np.uint64(31))) + np.asarray(length).astype(np.uint64))


def run_hashes(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the words ``start[i]:stop[i]`` for each ``i``."""
    halves = hashes & np.uint64(PRIME), (hashes >> np.uint64(31)) & np.uint64(PRIME)
    low, high = (_run_values(half, point, start, stop) for half, point in zip(halves, _WORD_POINTS, strict=True))
    return _joined(low, high, stop - start)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; run ``i`` begins at word ``i``."""
    first = np.arange(max(0, len(hashes) - size + 1))
    return run_hashes(hashes, first, first + size)


def lower_cased(w: Words) -> Words:
    """The same words with A-Z in lower case."""
    return Words(_LOWER[w.data], w.offsets, w.start, w.end, w.first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def words_of(texts: pa.Array) -> Words:
    """Words of a string array; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8)[bounds[0] : bounds[-1]] if held else np.zeros(0, np.uint8)
    offsets = bounds - bounds[0]
    inside = ~is_space(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[cuts[1:] - 1] = inside[cuts[1:] - 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about ``SLICE_BYTES`` bytes, one text at least."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0).cast(pa.int64()))
    part = np.cumsum(sizes) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
