"""Words of many texts at once as numpy arrays: positions and 64-bit hashes.

Operators on words read Arrow batches and never make a Python string for each
word.  A batch is cut into chunks of whole texts; in a chunk, every word is a
byte span with the index of its text, and hashes of spans come from one
running sum over the bytes, so that their cost does not depend on the number
of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are looked at together; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

#: Byte spans are hashed in blocks of about this many bytes.
_BLOCK = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 3  # odd, so that it has an inverse modulo 2**64
_STEP = 0xD6E8FEB86659FD93

#: Separators of ``[^\x20\x09-\x0D]+``.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Separators of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``: all of ASCII but digits and small letters.
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:128] = True
NOT_ALPHANUMERIC[48:58] = False
NOT_ALPHANUMERIC[97:123] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, _BLOCK + 4096), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 16 * _BLOCK:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (one to one)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    return h


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; ``start`` ascends and spans do not overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    inverse = pow(_BASE, -1, 2**64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + _BLOCK, side="right")))
        low, high = int(start[a]), int(end[b - 1])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * _power_table(_BASE, high - low), out=sums[1:])
        s, e = start[a:b] - low, end[a:b] - low
        out[a:b] = (sums[e] - sums[s]) * _power_table(inverse, high - low)[s]
        a = b
    return mix(out)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive word hashes; texts' bounds are the caller's matter."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    if size <= 8:
        out = words[:n].copy()
        for k in range(1, size):
            out *= np.uint64(_STEP)
            out += words[k : k + n]
        return mix(out)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power_table(_STEP, len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _power_table(pow(_STEP, -1, 2**64), n))


@dataclass
class Texts:
    """A chunk of whole texts: their bytes end to end, with ``offsets`` (one more than texts)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """With A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    def words(self, separators: np.ndarray = SPACES) -> Words:
        """The maximal runs of bytes that are no separators, none reaching over two texts."""
        inside = ~separators[self.data]
        bounds = self.offsets[1:-1]
        bounds = bounds[bounds < len(inside)]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[bounds] = inside[bounds]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        bounds = bounds[bounds > 0]
        last[bounds - 1] = inside[bounds - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return Words(self, start, end, np.searchsorted(start, self.offsets))


@dataclass
class Words:
    """Words of a chunk: byte spans, and ``bounds`` with the first word of each text."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def hashes(self) -> np.ndarray:
        return span_hashes(self.texts.data, self.start, self.end)


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1)
    at = at.astype(np.int64)
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return Texts(held[at[0] : at[-1]], at - at[0])


def chunks(batches: Iterable[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into runs of whole rows with about ``size`` bytes in column ``text``."""
    for batch in batches:
        offsets = texts_of(batch.column(text)).offsets
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, side="right")) - 1)
            part = batch.slice(a, b - a)
            yield part, texts_of(part.column(text))
            a = b
