"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Arrow keeps a string column as one byte buffer with offsets. Working on that
buffer finds and hashes the words of hundreds of texts with a handful of array
operations, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Texts are worked on in slices of about so many bytes; one text is never cut.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base, and of its inverse, modulo 2**64, for exponents 0 to n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base & _MASK, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers, _inverses = tables
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a slice of texts, in order.

    ``first[i]`` to ``first[i + 1]`` are the word numbers of text ``i``;
    ``start`` and ``end`` are byte positions in ``data``, and ``hash`` is equal
    for equal words. ``bounds`` are the texts' byte positions in ``data``.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: first row, row after the last, bytes, byte positions.

    A null counts as an empty text. A run holds one text at least, so only a
    text that is itself longer makes a run longer than ``slice_bytes``.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes ``data[start:end]``, equal for equal runs."""
    powers, inverses = power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])


def gather_runs(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after another."""
    at = np.repeat(start - (np.cumsum(length) - length), length)
    at += np.arange(len(at))
    return values[at]


def find_words(data: np.ndarray, bounds: np.ndarray, blanks: bytes = BLANKS, lower: bool = True) -> Words:
    """Maximal runs of bytes outside ``blanks`` within each text, with a hash of each."""
    if lower:
        data = lower_table()[data]
    inside = np.ones(256, bool)
    inside[list(blanks)] = False
    inside = inside[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, bounds, np.zeros(len(bounds), np.int64), none, none, none.astype(np.uint64))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < n)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, bounds, np.searchsorted(start, bounds), start, end, run_hashes(data, start, end))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[k : k + n]
    return mix(total)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[int]:
    """Overlapping or touching spans united, flat: begin, end, begin, end ..."""
    out: list[int] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += begin, end
    return out
