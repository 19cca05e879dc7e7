"""Vectorised word and shingle hashing over Arrow string columns.

The texts of an Arrow batch already lie back to back in one byte buffer, so
words are found and hashed for many texts at once with NumPy.  Texts are
handled in slices that fit a processor's cache; a longer text is a slice of its
own, so a task's memory is bounded by its longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes as words see them: A-Z in lower case, white space as 0.  A real NUL byte
# belongs to words and takes a value that UTF-8 never uses.
_FOLDED = bytes(0 if b in b" \t\n\v\f\r" else 0xFF if b == 0 else b + 32 if 65 <= b <= 90 else b
                for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(n, _BASE, dtype=np.uint64)
            back = np.full(n, _BASE_INVERSE, dtype=np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) of runs of texts.

    ``offsets`` has one entry more than the run has rows; nulls count as empty.
    """
    texts = column.cast(pa.large_string()).fill_null("")
    rows = len(texts)
    if not rows:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + rows + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    start = 0
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the word offset of each text.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return; A-Z hash like a-z.
    """
    texts = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(texts + 1, np.int64)
    folded = np.frombuffer(data.tobytes().translate(_FOLDED), dtype=np.uint8)
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = heads[1:] - 1
    ends[tails] = inside[tails]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(folded * up[1:], out=sums[1:])
    hashes = mix((sums[stops + 1] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending; quicker than np.unique on short arrays."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray,
                   size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word shingles of each text, and their offsets per text.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    Hashes are below 2**63.
    """
    counts = np.diff(bounds)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    places = np.concatenate([[0], np.cumsum(number)])
    if not len(words):
        return np.zeros(0, np.uint64), places
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    first = np.arange(places[-1]) + np.repeat(bounds[:-1] - places[:-1], number)
    hashes = np.zeros(len(first), np.uint64)
    left = np.repeat(counts, number) - (first - np.repeat(bounds[:-1], number))
    for j in range(size):
        part = padded[first + j] if j == 0 else np.where(left > j, padded[first + j], np.uint64(j))
        hashes = mix(hashes * _ODD + part)
    return hashes >> np.uint64(1), places
