"""Words of whole texts, hashed column by column with numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Words and word sequences are compared by
64-bit hashes; everything works on the buffers of an Arrow string column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 22
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Parts words at all ASCII signs as well: everything below 128 but letters, or but letters and digits.
NO_LETTER = np.arange(256) < 128
NO_LETTER[[*range(65, 91), *range(97, 123)]] = False
NO_LETTER_OR_DIGIT = NO_LETTER.copy()
NO_LETTER_OR_DIGIT[48:58] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows one after another, and the offset of each row (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows of about `size` text bytes, so that memory follows the longest text alone."""
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(length, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


class Words:
    """All words of a column: `start` and `end` (byte positions), `hash`, and `edge` (first word of each row).

    `apart` tells which bytes part words; `lower` reads A-Z as a-z.
    """

    def __init__(self, column: pa.Array, lower: bool = False, apart: np.ndarray = _SPACE) -> None:
        data, offsets = text_bytes(column)
        self.data, self.apart = data, apart
        solid = ~apart[data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.edge = np.searchsorted(self.start, offsets)
        self.table = _BYTE[_LOWER] if lower else _BYTE
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            stop = max(at + 1, int(np.searchsorted(self.end, self.start[at] + SLICE_BYTES)))
            start, low, high = self.start[at:stop], self.start[at], self.end[stop - 1]
            place = np.arange(low, high) - np.repeat(start, np.diff(np.append(start, high)))
            value = self.table[self.data[low:high]] * _PLACE[place & 4095]
            if high - low > 4096:  # letters 4,096 places apart in one word would otherwise commute
                value *= (2 * (place >> 12) + 1).astype(np.uint64)
            value[self.apart[self.data[low:high]]] = 0
            out[at:stop] = mix(np.add.reduceat(value, start - low) + (self.end[at:stop] - start).astype(np.uint64))
            at = stop
        return out

    def heads(self, n: int) -> np.ndarray:
        """Hash of the first n bytes of each word, never equal to the hash of a word."""
        out, letter = np.zeros(len(self.start), np.uint64), self.table[self.data]
        for k in range(n):
            at = self.start + k
            inside = at < self.end
            out[inside] += letter[at[inside]] * _PLACE[k]
        return mix(out + np.uint64(n) * _PLACE[n])

    def sequences(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; rows of fewer words and the last n - 1 words of a row are not valid."""
        size = max(0, len(self.hash) - n + 1)
        out = np.zeros(size, np.uint64)
        for i in range(n):
            out += self.hash[i : i + size] * _PLACE[i]
        return mix(out)

    def row_sequences(self, n: int, sequences: np.ndarray) -> Iterator[np.ndarray]:
        """The valid part of `sequences(n)` of each row."""
        for a, b in zip(self.edge.tolist(), self.edge[1:].tolist()):
            yield sequences[a : max(a, b - n + 1)]

    def shingle_sets(self, n: int) -> Iterator[np.ndarray]:
        """Sorted distinct n-word sequences of each row; a row of fewer words has its whole sequence, an empty one none."""
        for (a, b), row in zip(zip(self.edge.tolist(), self.edge[1:].tolist()), self.row_sequences(n, self.sequences(n))):
            if a < b < a + n:
                row = mix(np.sum(self.hash[a:b] * _PLACE[: b - a], keepdims=True, dtype=np.uint64))
            yield np.unique(row)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of equal `keys`, run by run, from batches in which such rows follow one another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            change[0] |= bool(held) and held[-1].column(key)[-1].as_py() != values[0]
        edges = np.flatnonzero(change).tolist()
        at = 0
        for edge in edges:
            if edge > at:
                held.append(batch.slice(at, edge - at))
            yield pa.Table.from_batches(held)
            held, at = [], edge
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)
