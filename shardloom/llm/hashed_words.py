"""64-bit hashes of all words of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space, which separates words.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


#: Value of each byte, after lower-casing A-Z.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_VALUES[65:91] = _VALUES[97:123]
_EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_UP = _powers(int(_ODD), _PIECE)
_DOWN = _powers(pow(int(_ODD), -1, 1 << 64), _PIECE)


def _hash_long(data: np.ndarray, values: np.ndarray) -> np.uint64:
    """The same hash for one word longer than a piece."""
    total, scale = np.uint64(0), np.uint64(1)
    step = np.uint64(pow(int(_ODD), _PIECE, 1 << 64))
    with np.errstate(over="ignore"):
        for at in range(0, len(data), _PIECE):
            part = data[at : at + _PIECE]
            total += scale * (values[part] * _UP[: len(part)]).sum(dtype=np.uint64)
            scale *= step
    return total


def word_spans(data: np.ndarray, edges: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where the words in ``data`` start and stop; none crosses an edge between texts."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] |= inside[inner]
    ends[inner - 1] |= inside[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, edges: np.ndarray, separators: np.ndarray = SPACES,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` in order, and for each text the index of its first word.

    Text i is ``data[edges[i]:edges[i + 1]]`` in UTF-8. The second array has
    one more entry than there are texts. Memory is a few times the input.
    """
    start, stop = word_spans(data, edges, separators)
    out, values, at = np.empty(len(start), dtype=np.uint64), _VALUES if lower else _EXACT_VALUES, 0
    while at < len(start):
        first = start[at]
        to = int(np.searchsorted(stop, first + _PIECE, side="right"))
        if to == at:
            out[at] = _hash_long(data[first : stop[at]], values)
            at += 1
            continue
        part = data[first : stop[to - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * _UP[: len(part)], out=sums[1:])
        s, e = start[at:to] - first, stop[at:to] - first
        out[at:to] = (sums[e] - sums[s]) * _DOWN[s]
        at = to
    return mix(out), np.searchsorted(start, edges)


def text_blocks(column: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string column as blocks of about ``most`` bytes: first row, bytes, and the texts' edges.

    Null texts are empty. A longer text is a block of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(edges, edges[row] + most, side="right")) - 1)
        yield row, data[edges[row] : edges[to]], edges[row : to + 1] - edges[row]
        row = to
