"""Words of whole Arrow batches, found and hashed with array operations.

A word is a run of ASCII digits, ASCII letters and non-ASCII characters; A-Z
count as a-z. Working on the UTF-8 bytes of a batch at once avoids one Python
object per word, and pieces of a bounded size keep memory flat for long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes whose intermediate arrays are held at once, and rows handed out together.
PIECE_BYTES = 1 << 20

# Lower-cased byte of every word byte, 0 for bytes between words.
FOLD = np.zeros(256, np.uint8)
for _byte in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    FOLD[_byte] = _byte
FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of some rows: the row of each, its byte range in ``data``, and 64-bit hashes.

    ``stems`` has one line for each asked length, with the hash of so many first
    bytes of the word (of the whole word, if it is not longer).
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    stems: np.ndarray


class Rows(NamedTuple):
    """Consecutive rows of a column: their bytes, row borders in these bytes, and words."""

    first: int
    data: np.ndarray
    border: np.ndarray
    words: Words

    @property
    def count(self) -> int:
        return len(self.border) - 1

    def word_borders(self) -> np.ndarray:
        """For each row, where its words begin; one more entry ends the last row."""
        return np.searchsorted(self.words.row, np.arange(self.count + 1))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the borders of its rows; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, borders, data = column.buffers()
    if not len(column) or borders is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    borders = np.frombuffer(borders, np.int64 if wide else np.int32)
    borders = borders[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def row_groups(borders: np.ndarray, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``most`` bytes; a longer row stands alone."""
    first, rows = 0, len(borders) - 1
    while first < rows:
        last = int(np.searchsorted(borders, borders[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def _powers(base: np.uint64, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges of ``data``; equal bytes give equal hashes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])


def _piece_ends(data: np.ndarray) -> Iterator[int]:
    """Cut points between words, about every ``PIECE_BYTES`` bytes."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        gaps = np.flatnonzero(FOLD[data[start : start + PIECE_BYTES]] == 0)
        if len(gaps):
            start += int(gaps[-1]) + 1
        else:
            after = np.flatnonzero(FOLD[data[start:]] == 0)
            start = start + int(after[0]) + 1 if len(after) else len(data)
        yield start
    yield len(data)


def _words(data: np.ndarray, border: np.ndarray, stems: tuple[int, ...]) -> Words:
    found, begin = [], 0
    for end in _piece_ends(data):
        size = end - begin
        if not size:
            continue
        folded = FOLD[data[begin:end]]
        inside = folded != 0
        new_row = border[(border > begin) & (border < end)] - begin
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[new_row[inside[new_row]]] = True
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[new_row[inside[new_row - 1]] - 1] = True
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        stops = [ends, *(np.minimum(ends, starts + n) for n in stems)]
        hashes = span_hashes(folded, starts, np.stack(stops))
        found.append((starts + begin, ends + begin, hashes))
        begin = end
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64), np.zeros((len(stems), 0), np.uint64))
    start, end, hashes = (np.concatenate(x, axis=-1) for x in zip(*found, strict=True))
    row = np.searchsorted(border, start, side="right") - 1
    return Words(row, start, end, hashes[0], hashes[1:])


def tokenised(column: pa.Array, stems: tuple[int, ...] = ()) -> Iterator[Rows]:
    """The rows of a string column with their words, a bounded number of bytes at a time."""
    data, borders = column_bytes(column)
    for first, last in row_groups(borders):
        border = borders[first : last + 1]
        part = data[border[0] : border[-1]]
        border = border - border[0]
        yield Rows(first, part, border, _words(part, border, stems))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of one text, in order."""
    hashes = [rows.words.hash for rows in tokenised(pa.array([text], pa.string()))]
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words; runs may cross row borders."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    rolled = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        rolled = rolled * np.uint64(0x100000001B3) + hashes[k : len(hashes) - size + 1 + k]
    return mix(rolled)
