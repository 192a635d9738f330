"""Vectorised words and shingles of whole Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Words are represented by 64-bit
hashes, so a column of texts becomes one flat array without Python objects.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Byte tables for ``hash_words``: A-Z lower-cased, and also with ASCII punctuation as white space.
LOWER = _LOWER
BARE = np.where([b < 128 and not chr(b).isalnum() for b in range(256)], 32, _LOWER).astype(np.uint8)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MUL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LONG_WORD = 64


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes, so temporaries stay small."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row starts; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(31))


def hash_words(column: pa.Array, table: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the index of each row's first word (one more entry at the end)."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = table[data]
    starts, ends = word_spans(data, offsets)
    return hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never cross a row's edge."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time; the few very long ones go through a library hash."""
    padded = np.zeros((len(data) // 8 + 3) * 8, dtype=np.uint8)
    padded[:len(data)] = data
    blocks = padded.view(np.uint64)
    out = lengths.astype(np.uint64) * _MUL
    live, at, left = np.flatnonzero(lengths <= _LONG_WORD), None, None
    at, left = starts[live], lengths[live]
    while len(live):
        shift = (at & 7).astype(np.uint64) << np.uint64(3)
        chunk = (blocks[at >> 3] >> shift) | ((blocks[(at >> 3) + 1] << np.uint64(1)) << (np.uint64(63) - shift))
        chunk &= np.where(left >= 8, _ALL, (np.uint64(1) << (np.minimum(left, 7).astype(np.uint64) << np.uint64(3))) - np.uint64(1))
        h = (out[live] ^ chunk) * _MUL
        out[live] = h ^ (h >> np.uint64(29))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = data[starts[i]:starts[i] + lengths[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return mix(out)


def shingles(words: np.ndarray, first: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, in text order and with repeats, and each row's first index.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    counts = np.diff(first)
    n = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    begin = np.concatenate([[0], np.cumsum(n)])
    if not len(words):
        return np.zeros(0, np.uint64), begin
    rolled = np.zeros(len(words), dtype=np.uint64)
    full = len(words) - width + 1
    if full > 0:
        rolled[:full] = width
        for k in range(width):
            rolled[:full] = rolled[:full] * _MUL + words[k:k + full]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        h = np.array([counts[row]], dtype=np.uint64)
        for w in words[first[row]:first[row + 1]]:
            h = h * _MUL + w
        rolled[first[row]] = h[0]
    at = np.repeat(first[:-1] - begin[:-1], n) + np.arange(begin[-1])
    return mix(rolled[at]), begin
