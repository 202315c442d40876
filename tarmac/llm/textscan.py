"""Vectorised word hashing over Arrow text columns.

Texts are read as the UTF-8 bytes Arrow already holds. A 256-entry table says
which bytes belong to words and what each contributes to a word's hash, so
words of any number of texts are found and hashed by a few numpy passes
instead of a Python loop. A text is never cut short: long texts are hashed in
pieces that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 22
PIECE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (a bijection)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def byte_table(separators: bytes) -> np.ndarray:
    """Hash contribution of every byte: 0 for separators; A-Z count as a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words are runs of anything but white space.
BLANK_SEPARATED = byte_table(bytes([32, *range(9, 14)]))
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts of about ``size``
    bytes together; a longer text comes alone. Null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _pieces(data: np.ndarray, breaks: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of pieces that end between words."""
    start, n = 0, len(data)
    while start < n:
        stop, span = n, PIECE_BYTES
        while start + span < n:
            gaps = np.flatnonzero(table[data[start + span // 2:start + span]] == 0)
            at = int(gaps[-1]) + start + span // 2 if len(gaps) else 0
            k = int(np.searchsorted(breaks, start + span, "right")) - 1
            at = max(at, int(breaks[k]))
            if at > start:
                stop = at
                break
            span *= 2
        yield start, stop
        start = stop


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, in order."""
    hashes, begins, ends = [], [], []
    for start, stop in _pieces(data, offsets, table):
        codes = table[data[start:stop]]
        inside = codes != 0
        n = len(codes)
        cut = np.zeros(n + 1, bool)
        lo, hi = np.searchsorted(offsets, [start, stop])
        cut[offsets[lo:hi] - start] = True
        cut[0] = cut[n] = True
        opens = inside & cut[:n]
        opens[1:] |= inside[1:] & ~inside[:-1]
        closes = inside & cut[1:]
        closes[:-1] |= inside[:-1] & ~inside[1:]
        first = np.flatnonzero(opens)
        if not len(first):
            continue
        last = np.flatnonzero(closes) + 1
        longest = int((last - first).max())
        powers = np.multiply.accumulate(np.full(longest, _BASE, np.uint64))
        place = np.arange(n)
        place[first[0]:] -= np.repeat(first, np.diff(first, append=n))
        np.minimum(place, longest - 1, out=place)
        hashes.append(mix(np.add.reduceat(codes * powers[place], first)))
        begins.append(first + start)
        ends.append(last + start)
    if not hashes:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none
    return np.concatenate(hashes), np.concatenate(begins), np.concatenate(ends)


def words_per_text(begins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bounds of each text's words in the arrays of ``hash_words``."""
    return np.searchsorted(begins, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word (windows may run
    over the end of a text; callers keep those inside one)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _STEP
        out += words[k:k + n]
    return mix(out)


def sums_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]
