"""Vectorised hashing of words and byte windows over whole columns of text.

Texts arrive as Arrow string columns. Their UTF-8 bytes lie side by side in one buffer, so numpy can
hash every word or window of thousands of documents at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; temporary arrays take about 60 times as much.
BLOCK_BYTES = 2_000_000

#: Odd multiplier of the polynomial hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)

#: The bytes that separate words: space and \x09 to \x0D.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit given."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random 64-bit value for each byte, and the same with A-Z taken as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole rows, each of about ``block_bytes`` or one row."""
    data, offsets = utf8(column)
    row = 0
    while row < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = max(end, row + 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def powers(n: int) -> np.ndarray:
    """BASE to the power 0 to n - 1."""
    out = np.full(max(n, 1), BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never reaches over the end of a text."""
    inside = ~SEPARATORS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the n + 1 offsets of the texts within them."""
    starts, ends = word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    table = FOLDED_BYTE_VALUES if fold_case else BYTE_VALUES
    letters = table[data[place + np.repeat(starts, lengths)]]
    letters *= powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, first)), bounds


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has one: the whole sequence. A text without words has none.
    """
    hashes, bounds = word_hashes(data, offsets)
    scale = powers(words)
    rolled = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for i in range(words):
        rolled += hashes[i : i + len(rolled)] * scale[i]
    rolled = mix(rolled)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            yield np.unique(rolled[a : b - words + 1])
        elif b > a:
            yield mix((hashes[a:b] * scale[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes that start at each position (not scrambled by ``mix``)."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    piece, size = BYTE_VALUES[data], 1  # piece[i] hashes size bytes from i on
    out, done = None, 0
    scale = BASE
    while True:
        if length & size:
            if out is None:
                out = piece.copy()
            else:
                n = len(data) - done - size + 1
                out = out[:n] * scale + piece[done : done + n]
            done += size
        if done == length:
            return out[: len(data) - length + 1]
        piece = piece[: len(piece) - size] * scale + piece[size:]
        scale = np.uint64(int(scale) ** 2 % 2**64)
        size *= 2
