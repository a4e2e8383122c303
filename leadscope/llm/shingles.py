"""Word shingles as 64-bit hashes, computed on whole Arrow text columns in numpy.

Words are runs of anything but space, tab, line feed, vertical tab, form feed
and carriage return, after lower-casing the letters A-Z. No Python string is
made: the hashes come straight from the column's UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_BYTE_BASE = _U(0x100000001B3)
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=_U)
_CHUNK_BYTES = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x + _STEP
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_HASH = mix64(_LOWER.astype(_U) + _U(1))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into the bytes) for slices of about a megabyte.

    Nulls count as empty text. A longer text makes a slice of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and where words start; no word goes on into the next row."""
    word = ~_IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = word[edges]
    return word, np.flatnonzero(begins)


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word, in code points from the start of its row."""
    word, starts = _word_starts(data, offsets)
    last = word.copy()
    last[:-1] &= ~word[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = word[edges]
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    shift = points[offsets[np.searchsorted(offsets, starts, side="right") - 1]]
    return points[starts] - shift, points[np.flatnonzero(last) + 1] - shift


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each row's words start (one entry more than rows)."""
    word, starts = _word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    lead = starts[0]
    data, word, own = data[lead:], word[lead:], starts - lead
    place = np.arange(len(data)) - np.repeat(own, np.diff(np.append(own, len(data))))
    power = np.cumprod(np.full(int(place.max()) + 1, _BYTE_BASE))
    value = _BYTE_HASH[data] * power[place]
    value[~word] = 0
    return mix64(np.add.reduceat(value, own)), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    for _, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets)
        n = max(len(words) - width + 1, 0)
        joined = np.zeros(n, _U)
        for k in range(width):
            joined = mix64(joined * _PLACE[0] + words[k : k + n])
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(joined[a : b - width + 1])
            elif b > a:
                short = np.array([b - a], dtype=_U)
                for w in words[a:b]:
                    short = mix64(short * _PLACE[1] + w)
                yield short
            else:
                yield np.zeros(0, _U)
