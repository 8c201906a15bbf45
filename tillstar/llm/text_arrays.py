"""Texts as flat numpy arrays: word boundaries, and hashes of any stretch in constant time.

Tasks receive Arrow batches. Working on one byte array per block of texts, rather
than on a Python object per word, keeps a task's cost at a few nanoseconds a byte
and its memory at a small multiple of ``BLOCK_BYTES`` (or of one text, if longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C1B  # odd, and 3 modulo 8, so that both it and its predecessor lose few bits
_LOW = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i for i below 2**16, and base**(i * 2**16): their products give every power needed."""
    low = np.full(_LOW, base, np.uint64)
    high = np.full(_LOW, pow(base, _LOW, 1 << 64), np.uint64)
    low[0] = high[0] = 1
    return np.multiply.accumulate(low), np.multiply.accumulate(high)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(table: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> np.ndarray:
    return table[0][at & (_LOW - 1)] * table[1][at >> 16]


@dataclass
class Block:
    """Consecutive texts of one Arrow batch: rows ``first`` to ``last``, joined without separators."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    _sums: np.ndarray | None = None

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of data[begin:end]; equal bytes give equal hashes wherever they stand."""
        if self._sums is None:
            n = len(self.data)
            ups = (_UP[1][: n // _LOW + 1, None] * _UP[0][None, :]).ravel()[:n]
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * ups, out=self._sums[1:])
        span = (self._sums[end] - self._sums[begin]) * _power(_DOWN, begin)
        return mix(span + (end - begin).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def words(self, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end of each word, and for each text the number of words before it (and the total last)."""
        solid = ~spaces[self.data]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        full = self.ends > self.starts
        opens[self.starts[full]] = solid[self.starts[full]]
        closes[self.ends[full] - 1] = solid[self.ends[full] - 1]
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return begin, end, np.append(np.searchsorted(begin, self.starts), len(begin))


def blocks(texts: pa.Array, translate: np.ndarray | None = None, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary Arrow column into blocks of about ``size`` bytes; null texts count as empty.

    A text is never split: one longer than ``size`` makes a block of its own.
    ``translate`` maps every byte, for example to lower case.
    """
    texts = texts.fill_null(b"") if texts.null_count else texts
    n = len(texts)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        data = raw[offsets[first] : offsets[last]]
        at = offsets[first : last + 1] - offsets[first]
        yield Block(first, last, data if translate is None else translate[data], at[:-1], at[1:])
        first = last
