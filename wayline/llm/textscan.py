"""Words, lines and hashes of whole Arrow batches of texts at once, in numpy.

A batch is scanned in slices of a few megabytes. All texts of a slice lie behind each other in one byte array; no
word, line or window reaches over the end of its text. Nulls count as empty texts.

Substring hashes are polynomial over random byte values, modulo 2**64, and then mixed. Any substring's hash comes
from two entries of one prefix sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
STEP = 0xD1342543DE82EF95

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_WHITE_SPACE = ~WHITE_SPACE
LINE_BYTES = np.ones(256, dtype=bool)
LINE_BYTES[10] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class _Powers:
    """Powers of the base and of its inverse, as many as the longest slice so far has bytes."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            def series(x: int) -> np.ndarray:
                out = np.full(n, x, dtype=np.uint64)
                out[0] = 1
                return np.multiply.accumulate(out)

            cls.up, cls.down = series(BASE), series(pow(BASE, -1, 1 << 64))
        return cls.up, cls.down


@dataclass
class Slice:
    """Consecutive rows of a batch: ``data`` holds their bytes, text i lies at ``bounds[i]:bounds[i + 1]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    _sums: np.ndarray | None = field(default=None, repr=False)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Slice:
        return Slice(self.first, LOWER[self.data], self.bounds)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest run of bytes for which the table ``inside`` is true."""
        mask = inside[self.data]
        if not len(mask):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        starts, ends = mask.copy(), mask.copy()
        starts[1:] &= ~mask[:-1]
        ends[:-1] &= ~mask[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < len(mask))]
        starts[cuts] |= mask[cuts]
        ends[cuts - 1] |= mask[cuts - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes ``starts[i]:ends[i]``."""
        up, down = _Powers.upto(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(BYTE_VALUES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Where the items of each text begin and end among ``starts`` (one entry more than texts)."""
        return np.searchsorted(starts, self.bounds)


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts into slices of about ``limit`` bytes; a longer text is a slice of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield Slice(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive word hashes; entry i covers words i to i + n - 1."""
    m = max(0, len(words) - n + 1)
    out = np.zeros(m, dtype=np.uint64)
    for k in range(n):
        out += words[k : k + m] * np.uint64(pow(STEP, k, 1 << 64))
    return mix(out)


def gram_starts(per_text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the n-grams that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(per_text) - n + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    skipped = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - skipped[text] + per_text[:-1][text], text


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column; list i takes the next ``counts[i]`` values."""
    bounds = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, type=kind))
